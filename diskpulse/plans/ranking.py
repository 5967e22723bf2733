"""Failure ranking jobs: per window, the 10 vaults with the most disk failures
on a single day, with the failed disks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskpulse.functions import window_start_ms
from diskpulse.operators import failures as ops
from diskpulse.operators.cleaning import first_day
from diskpulse.plans.cleaning import CLEAN_READINGS_SQL, clean_failures_of, clean_readings_of
from diskpulse.schemas import DAY_MS, RANKING_OUTPUT_SCHEMA, RANKING_OUTPUTS, RANKING_SLOTS
from diskpulse.session import scratch_dir
from diskpulse.sources.results import read_by_output, write_by_output

def daily_failures_sql(clean_sql: str = CLEAN_READINGS_SQL) -> str:
    """Daily failures per vault; disks as a sorted distinct list."""
    return f"""
SELECT epoch_ms(event_time) - epoch_ms(event_time) % {DAY_MS} AS ts,
       vault_id,
       count(*) AS failures,
       list_sort(list_distinct(list({{'model': model, 'serial_number': serial_number}}))) AS disks
FROM ({clean_sql}) AS clean
WHERE failure
GROUP BY 1, 2
"""


DAILY_FAILURES_SQL = daily_failures_sql()


def _peak_sql(size_days: int, clean_sql: str = CLEAN_READINGS_SQL) -> str:
    size = size_days * DAY_MS
    return f"""
SELECT ts - ts % {size} AS window_ts, vault_id, ts AS day_ts, failures, disks,
       row_number() OVER (PARTITION BY ts - ts % {size}, vault_id
                          ORDER BY failures DESC, ts ASC) AS pick
FROM ({daily_failures_sql(clean_sql)}) AS daily
"""


PEAK_DAILY_FAILURES_SQL = f"""
SELECT window_ts AS ts, vault_id, day_ts, failures, disks
FROM ({_peak_sql(3)}) AS p
WHERE pick = 1
"""


def _ranking_long_sql(size_days: int, clean_sql: str = CLEAN_READINGS_SQL) -> str:
    return f"""
SELECT ts, rank::INTEGER AS rank, vault_id, failures, disks FROM (
  SELECT window_ts AS ts, vault_id, day_ts, failures, disks,
         row_number() OVER (PARTITION BY window_ts
                            ORDER BY failures DESC, day_ts ASC, vault_id ASC) AS rank
  FROM ({_peak_sql(size_days, clean_sql)}) AS p
  WHERE pick = 1
) AS r
WHERE rank <= {RANKING_SLOTS}
"""


def _ranking_sql(size_days: int, clean_sql: str = CLEAN_READINGS_SQL) -> str:
    return f"""
SELECT ts,
       list({{'vault_id': vault_id, 'failures': failures, 'disks': disks}} ORDER BY rank) AS ranking
FROM ({_ranking_long_sql(size_days, clean_sql)}) AS l
GROUP BY ts
"""


FAILURE_RANKING_1D_SQL = _ranking_sql(1)
FAILURE_RANKING_3D_SQL = _ranking_sql(3)
FAILURE_RANKING_23D_SQL = _ranking_sql(23)
FAILURE_RANKING_LONG_SQL = _ranking_long_sql(3)
def ranking_outputs_sql(clean_sql: str = CLEAN_READINGS_SQL) -> str:
    """Rankings at the three named window sizes, one after the other."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS output, * FROM ({_ranking_sql(days, clean_sql)}) AS q{days}"
        for name, days in RANKING_OUTPUTS
    )


FAILURE_RANKING_MULTI_SQL = ranking_outputs_sql()
FAILURE_RANKING_ALL_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
first_day AS (
  SELECT epoch_ms(min(event_time)) - epoch_ms(min(event_time)) % {DAY_MS} AS ts FROM clean
),
daily AS (
  SELECT epoch_ms(event_time) - epoch_ms(event_time) % {DAY_MS} AS day_ts, vault_id,
         count(*) AS failures,
         list_sort(list_distinct(list({{'model': model, 'serial_number': serial_number}}))) AS disks
  FROM clean WHERE failure GROUP BY 1, 2
),
peak AS (
  SELECT *, row_number() OVER (PARTITION BY vault_id ORDER BY failures DESC, day_ts) AS pick
  FROM daily
),
ranked AS (
  SELECT vault_id, failures, disks,
         row_number() OVER (ORDER BY failures DESC, day_ts, vault_id) AS rank
  FROM peak WHERE pick = 1
)
SELECT (SELECT ts FROM first_day) AS ts,
       list({{'vault_id': vault_id, 'failures': failures, 'disks': disks}} ORDER BY rank) AS ranking
FROM ranked
WHERE rank <= {RANKING_SLOTS}
HAVING count(*) > 0
"""


def daily_failures_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.daily_failures(clean_failures_of(spark, base_dir))


def daily_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vault and day: failure rows and the distinct failed disks."""
    return daily_failures_of(spark, base_dir)


def peak_daily_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 3-day window and vault: the worst single day, with its disks."""
    return ops.peak_daily_failures(daily_failures_of(spark, base_dir), 3 * DAY_MS)


def failure_ranking_1d(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.failure_ranking(daily_failures_of(spark, base_dir), 1 * DAY_MS)


def failure_ranking_3d(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.failure_ranking(daily_failures_of(spark, base_dir), 3 * DAY_MS)


def failure_ranking_23d(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.failure_ranking(daily_failures_of(spark, base_dir), 23 * DAY_MS)


def failure_ranking_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ranking over the whole period, starting on the first day of data.

    The first day is that of the earliest clean reading, failed or not.
    """
    start = first_day(clean_readings_of(spark, base_dir))
    peaks = ops.whole_period_peaks(daily_failures_of(spark, base_dir), start)
    return ops.ranking_records(ops.top_vaults(peaks))


def failure_ranking_multi(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rankings at 1, 3 and 23 days from one daily aggregation, tagged
    ``query2_day``, ``query2_3days`` and ``query2_alldays``; one result set is
    written per output name under ``out_dir`` (a new folder below the
    checkpoint folder when not given) and returned as read back."""
    results = ops.failure_ranking_by_output(daily_failures_of(spark, base_dir), RANKING_OUTPUTS)
    out_dir = out_dir or f"{scratch_dir(spark, 'ranking-outputs')}/results"
    write_by_output(results, out_dir)
    return read_by_output(spark, out_dir, RANKING_OUTPUT_SCHEMA)


def failure_ranking_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 3-day ranking, one row per ranked vault with its rank."""
    peaks = ops.peak_daily_failures(daily_failures_of(spark, base_dir), 3 * DAY_MS)
    return ops.top_vaults(peaks).select(
        "ts", F.col("rank").cast("int").alias("rank"), "vault_id", "failures", "disks"
    )


def failure_ranking_from_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """3- and 23-day rankings rebuilt from the daily rankings alone.

    Each entry of a daily ranking is one vault's day; the multi-day rankings
    keep each vault's best entry per window and rank again.
    """
    entries = ops.daily_entries_of_rankings(failure_ranking_1d(spark, base_dir))
    return ops.failure_ranking_by_output(entries, RANKING_OUTPUTS[1:])


__all__ = [
    "daily_failures",
    "failure_ranking_1d",
    "failure_ranking_23d",
    "failure_ranking_3d",
    "failure_ranking_all",
    "failure_ranking_from_daily",
    "failure_ranking_long",
    "failure_ranking_multi",
    "peak_daily_failures",
    "window_start_ms",
]
