"""Fleet health jobs over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diskpulse.operators import fleet
from diskpulse.operators.cleaning import checked_fields, clean_events
from diskpulse.plans.cleaning import CLEAN_READINGS_SQL, clean_readings_of, clean_rules_sql
from diskpulse.schemas import DAY_MS
from diskpulse.session import use_utc
from diskpulse.sources.tables import read_readings

VAULT_FAILURE_RATE_DAILY_SQL = f"""
SELECT epoch_ms(event_time) - epoch_ms(event_time) % {DAY_MS} AS ts,
       vault_id,
       count(DISTINCT (model, serial_number)) AS disks_reporting,
       count(*) FILTER (WHERE failure) AS failures,
       count(*) FILTER (WHERE failure) * 1000.0 / count(DISTINCT (model, serial_number)) AS failures_per_1000
FROM ({CLEAN_READINGS_SQL}) AS clean
GROUP BY 1, 2
"""


def vault_failure_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vault and day: reporting disks, failures and failures per 1000 disks."""
    return fleet.daily_failure_rate(clean_readings_of(spark, base_dir))


DRIVE_LIFE_TABLE_SQL = rf"""
WITH days AS (
  SELECT model, serial_number, epoch_ms(event_time) // {DAY_MS} AS day, bool_or(failure) AS failed,
         max(CASE WHEN regexp_matches(s9_power_on_hours, '\A[0-9]+(\.[0-9]+)?\z')
                   AND TRY_CAST(s9_power_on_hours AS DOUBLE) <= 1000000
                  THEN TRY_CAST(s9_power_on_hours AS DOUBLE) END) AS hours
  FROM ({clean_rules_sql("smart_readings", keep="s9_power_on_hours, ")}) AS clean
  GROUP BY ALL
),
ends AS (SELECT model, serial_number, min(day) AS last FROM days WHERE failed GROUP BY ALL),
ages AS (
  SELECT model, floor(hours / 8760)::INTEGER AS age_years, count(*) AS disk_days,
         count(*) FILTER (WHERE failed) AS failures
  FROM days LEFT JOIN ends USING (model, serial_number)
  WHERE last IS NULL OR day <= last
  GROUP BY ALL
)
SELECT *, 365.0::DOUBLE * failures / disk_days AS annual_rate,
       (SELECT exp(-sum(365.0::DOUBLE * b.failures / b.disk_days)) FROM ages b
        WHERE b.model = a.model AND b.age_years <= a.age_years) AS survival
FROM ages a
"""


def drive_life_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate and survival of each drive model by year of age."""
    use_utc(spark)
    hours = ["s9_power_on_hours"]
    return fleet.drive_life_table(clean_events(checked_fields(read_readings(spark, base_dir), hours), hours))


DISK_TEMPERATURE_OUTLIERS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
readings AS (
  SELECT epoch_ms(event_time) - epoch_ms(event_time) % {DAY_MS} AS ts, vault_id, serial_number,
         model, s194_temperature_celsius
  FROM clean
),
stats AS (
  SELECT ts, vault_id, avg(s194_temperature_celsius) AS mean_s194,
         stddev_samp(s194_temperature_celsius) AS stddev_s194
  FROM readings GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT r.ts, r.vault_id, r.serial_number, r.model, r.s194_temperature_celsius,
       s.mean_s194, s.stddev_s194
FROM readings r JOIN stats s USING (ts, vault_id)
WHERE s.stddev_s194 > 0 AND abs(r.s194_temperature_celsius - s.mean_s194) > 3 * s.stddev_s194
"""


def disk_temperature_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their vault's daily mean."""
    return fleet.temperature_outliers(clean_readings_of(spark, base_dir))
