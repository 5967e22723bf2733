"""Which streamed results late readings would have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskpulse.operators.corrections import changed_results
from diskpulse.plans import messages, streams
from diskpulse.streaming import windowed

STATISTICS = ["count", "mean_s194", "stddev_s194"]
COLUMNS = ["output", "ts", "vault_id", *[c for v in [*STATISTICS, "ranking"] for c in (f"published_{v}", v)]]

LATE_ROW_CORRECTIONS_SQL = f"""
SELECT a.output, a.ts, a.vault_id, p.count AS published_count, a.count, p.mean_s194 AS published_mean_s194,
       a.mean_s194, p.stddev_s194 AS published_stddev_s194, a.stddev_s194,
       NULL AS published_ranking, NULL AS ranking
FROM ({messages.VAULT_TEMPERATURE_MESSAGES_SQL}) AS a
LEFT JOIN ({streams.STREAM_VAULT_TEMPERATURE_SQL}) AS p
  ON p.output = a.output AND p.ts = a.ts AND p.vault_id = a.vault_id
WHERE a.count IS DISTINCT FROM p.count
UNION ALL
SELECT a.output, a.ts, NULL, NULL, NULL, NULL, NULL, NULL, NULL, p.ranking, a.ranking
FROM ({messages.FAILURE_RANKING_MESSAGES_SQL}) AS a
LEFT JOIN ({streams.STREAM_FAILURE_RANKING_SQL}) AS p ON p.output = a.output AND p.ts = a.ts
WHERE a.ranking IS DISTINCT FROM p.ranking
"""


def late_row_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published results of the raw topic's streams that late rows change, with old and corrected values.

    The stream keeps late rows apart, folded by window, so only the windows that they
    touch are worked out again, and no reading is read twice.  Rows on temperature have
    null rankings; rows on rankings have null vaults and statistics.
    """
    job = streams.raw_topic_with_late_rows(spark, base_dir)
    temperature = changed_results(
        windowed.read_temperature(spark, job),
        windowed.corrected_temperature(spark, job),
        ["output", "ts", "vault_id"],
        STATISTICS,
        by="count",
    )
    ranking = changed_results(
        windowed.read_ranking(spark, job), windowed.corrected_ranking(spark, job), ["output", "ts"], ["ranking"], by="ranking"
    )
    return temperature.unionByName(ranking, allowMissingColumns=True).select(*map(F.col, COLUMNS))
