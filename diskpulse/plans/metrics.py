"""Dashboard roll-ups over the operator metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diskpulse.operators import rollups
from diskpulse.session import use_utc
from diskpulse.sources.tables import read_metric_samples

# NaN samples are recognised by their text form: comparisons and isnan() on
# NaN read from Parquet are not reliable in every DuckDB release.
LATENCY_ROLLUP_SQL = """
SELECT date_trunc('hour', sample_time) AS bucket_start, job_name, max(value) AS max_latency
FROM metric_samples
WHERE metric = 'latency' AND job_name IS NOT NULL AND value::VARCHAR <> 'nan'
  AND quantile = CASE WHEN job_name = 'query1_alldays' THEN '0.99' ELSE '0.999' END
GROUP BY 1, 2
"""

THROUGHPUT_ROLLUP_SQL = """
SELECT date_trunc('hour', sample_time) AS bucket_start, job_name, avg(value) AS mean_rate
FROM (SELECT DISTINCT * FROM metric_samples
      WHERE metric = 'records_out_per_second' AND job_name IS NOT NULL
        AND value::VARCHAR <> 'nan')
GROUP BY 1, 2
"""


def latency_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job and hour, the worst operator latency at the watched quantile."""
    use_utc(spark)
    return rollups.latency_rollup(read_metric_samples(spark, base_dir))


def throughput_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job and hour, the mean records-out rate across operators."""
    use_utc(spark)
    return rollups.throughput_rollup(read_metric_samples(spark, base_dir))
