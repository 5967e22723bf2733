"""Vault temperature jobs: count, mean and sample standard deviation of disk
temperature per watched vault (1000-1020) and tumbling window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diskpulse.operators.temperature import (
    pooled_from_daily_statistics,
    vault_model_temperature,
    vault_temperature,
    vault_temperature_outputs,
    vault_temperature_whole_period,
)
from diskpulse.operators.cleaning import first_day
from diskpulse.plans.cleaning import CLEAN_READINGS_SQL, clean_readings_of, clean_watched_of
from diskpulse.schemas import DAY_MS, TEMPERATURE_OUTPUT_SCHEMA, TEMPERATURE_OUTPUTS
from diskpulse.session import scratch_dir
from diskpulse.sources.results import read_by_output, write_by_output


def temperature_sql(size_days: int, clean_sql: str = CLEAN_READINGS_SQL) -> str:
    """Statistics per vault and epoch-aligned window over clean events."""
    size = size_days * DAY_MS
    return f"""
SELECT epoch_ms(event_time) - (epoch_ms(event_time) % {size}) AS ts,
       vault_id,
       count(*) AS count,
       avg(s194_temperature_celsius) AS mean_s194,
       CASE WHEN count(*) < 2 THEN 'NaN'::DOUBLE
            ELSE stddev_samp(s194_temperature_celsius) END AS stddev_s194
FROM ({clean_sql}) AS clean
WHERE vault_id BETWEEN 1000 AND 1020
GROUP BY 1, 2
"""


VAULT_TEMPERATURE_1D_SQL = temperature_sql(1)
VAULT_TEMPERATURE_3D_SQL = temperature_sql(3)
VAULT_TEMPERATURE_23D_SQL = temperature_sql(23)

VAULT_TEMPERATURE_ALL_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT (SELECT epoch_ms(min(event_time)) - epoch_ms(min(event_time)) % {DAY_MS} FROM clean) AS ts,
       vault_id,
       count(*) AS count,
       avg(s194_temperature_celsius) AS mean_s194,
       CASE WHEN count(*) < 2 THEN 'NaN'::DOUBLE
            ELSE stddev_samp(s194_temperature_celsius) END AS stddev_s194
FROM clean
WHERE vault_id BETWEEN 1000 AND 1020
GROUP BY 2
"""

def temperature_outputs_sql(clean_sql: str = CLEAN_READINGS_SQL) -> str:
    """The three named window sizes, one after the other."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS output, * FROM ({temperature_sql(days, clean_sql)}) AS q{days}"
        for name, days in TEMPERATURE_OUTPUTS
    )


VAULT_TEMPERATURE_MULTI_SQL = temperature_outputs_sql()


def _model_temperature_sql(size_days: int) -> str:
    size = size_days * DAY_MS
    return f"""
SELECT epoch_ms(event_time) - (epoch_ms(event_time) % {size}) AS ts,
       vault_id,
       model,
       count(*) AS count,
       avg(s194_temperature_celsius) AS mean_s194,
       CASE WHEN count(*) < 2 THEN 'NaN'::DOUBLE
            ELSE stddev_samp(s194_temperature_celsius) END AS stddev_s194
FROM ({CLEAN_READINGS_SQL}) AS clean
WHERE vault_id BETWEEN 1000 AND 1020
GROUP BY 1, 2, 3
"""


VAULT_TEMPERATURE_BY_MODEL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output, * FROM ({_model_temperature_sql(days)}) AS q{days}"
    for name, days in TEMPERATURE_OUTPUTS
)


def vault_temperature_1d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vault and 1-day window."""
    return vault_temperature(clean_watched_of(spark, base_dir), 1 * DAY_MS)


def vault_temperature_3d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vault and 3-day window."""
    return vault_temperature(clean_watched_of(spark, base_dir), 3 * DAY_MS)


def vault_temperature_23d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vault and 23-day window (epoch-aligned, so a month spans two)."""
    return vault_temperature(clean_watched_of(spark, base_dir), 23 * DAY_MS)


def vault_temperature_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vault over one window from the first day of any vault's readings."""
    start = first_day(clean_readings_of(spark, base_dir))
    return vault_temperature_whole_period(clean_watched_of(spark, base_dir), start)


def vault_temperature_multi(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All three window sizes from one scan, tagged ``query1_day``,
    ``query1_3days`` and ``query1_alldays``; one result set is written per
    output name under ``out_dir`` (a new folder below the checkpoint folder
    when not given) and returned as read back."""
    results = vault_temperature_outputs(clean_watched_of(spark, base_dir), TEMPERATURE_OUTPUTS)
    out_dir = out_dir or f"{scratch_dir(spark, 'temperature-outputs')}/results"
    write_by_output(results, out_dir)
    return read_by_output(spark, out_dir, TEMPERATURE_OUTPUT_SCHEMA)


def vault_temperature_from_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """3- and 23-day statistics rebuilt from the finished daily rows alone."""
    daily = vault_temperature_1d(spark, base_dir)
    return pooled_from_daily_statistics(daily, TEMPERATURE_OUTPUTS[1:])


def vault_temperature_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics per watched vault and drive model at 1, 3 and 23 days,
    tagged like the vault statistics (``query1_day`` ...)."""
    return vault_model_temperature(clean_watched_of(spark, base_dir), TEMPERATURE_OUTPUTS)
