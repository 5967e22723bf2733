"""Recovery of readings that cleaning drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diskpulse.operators import repair
from diskpulse.operators.cleaning import damaged_events
from diskpulse.plans.cleaning import CLEAN_READINGS_SQL, clean_readings_of, clean_rules_sql
from diskpulse.schemas import DAY_MS
from diskpulse.session import scratch_dir, use_utc
from diskpulse.sources.tables import read_readings


def _plain_sql(text: str) -> str:
    shorter = f"regexp_replace(coalesce({text}, ''), '{repair.WHITE_SPACE}', '', 'g')"
    # The distance counts bytes.  Known disks are in ASCII, so any one-byte mark can stand for other code points.
    shorter = f"regexp_replace({shorter}, '[^\\x00-\\x7F]', '*', 'g')"
    return f"translate({shorter}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


# The two texts travel beside made-up valid ones, so that the other rules alone decide.
_OTHERWISE_CLEAN_SQL = clean_rules_sql(
    "(SELECT * REPLACE ('S' AS serial_number, 'M' AS model), serial_number AS damaged_serial_number, model AS damaged_model"
    " FROM smart_readings) AS raw",
    keep="damaged_serial_number, damaged_model, ",
)

REPAIRED_READINGS_SQL = rf"""
WITH clean AS ({CLEAN_READINGS_SQL}),
damaged AS (
  SELECT *, row_number() OVER () AS id FROM ({_OTHERWISE_CLEAN_SQL}) AS typed
  WHERE NOT coalesce(regexp_matches(damaged_serial_number, '\A[A-Z0-9_-]+\n?\z')
                     AND regexp_matches(damaged_model, '\A[A-Za-z0-9 _.-]+\n?\z'), false)
),
disks AS (SELECT DISTINCT model, serial_number, vault_id FROM clean),
matches AS (
  SELECT d.id, k.model, k.serial_number
  FROM damaged d JOIN disks k ON k.vault_id = d.vault_id
   AND levenshtein({_plain_sql("d.damaged_serial_number")}, {_plain_sql("k.serial_number")}) <= 1
   AND levenshtein({_plain_sql("d.damaged_model")}, {_plain_sql("k.model")}) <= 1
  WHERE NOT EXISTS (
    SELECT 1 FROM clean c WHERE c.model = k.model AND c.serial_number = k.serial_number
      AND epoch_ms(c.event_time) // {DAY_MS} = epoch_ms(d.event_time) // {DAY_MS})
),
repaired AS (
  SELECT id, any_value(model) AS model, any_value(serial_number) AS serial_number
  FROM matches GROUP BY id HAVING count(*) = 1
)
SELECT d.event_time, r.serial_number, r.model, d.failure, d.vault_id, d.s194_temperature_celsius,
       d.damaged_serial_number, d.damaged_model
FROM damaged d JOIN repaired r USING (id)
"""


def repaired_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings dropped for a damaged serial number or model, with the one known disk each must belong to."""
    use_utc(spark)
    damaged = damaged_events(read_readings(spark, base_dir))
    return repair.repaired_readings(damaged, clean_readings_of(spark, base_dir), scratch_dir(spark, "repaired"))
