"""Cleaning jobs over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diskpulse.operators.cleaning import (
    checked_fields,
    clean_events,
    in_vaults,
    keep_required_fields,
    keep_valid_identifiers,
    keep_valid_timestamps,
    may_have_failed,
)
from diskpulse.operators.temperature import WATCHED_VAULTS, watched_vaults
from diskpulse.session import use_utc
from diskpulse.sources.tables import read_readings

# The cleaning rules as SQL over the text columns of ``smart_readings``.
CLEAN_RULES_SQL = r"""
SELECT {keep}event_time, serial_number, model, failure, vault_id, s194_temperature_celsius
FROM (
  SELECT {keep}
    make_timestamp((epoch_us(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f')) // 1000) * 1000) AS event_time,
    serial_number,
    model,
    CASE WHEN regexp_matches(failure, '\A[+-]?[0-9]+\z')
         THEN regexp_matches(failure, '[1-9]') END AS failure,
    CASE WHEN regexp_matches(vault_id, '\A[+-]?[0-9]+\z')
         THEN TRY_CAST(vault_id AS INTEGER) END AS vault_id,
    CASE WHEN regexp_matches(s194_temperature_celsius, '\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z')
         THEN TRY_CAST(CASE WHEN regexp_replace(s194_temperature_celsius, '\.[0-9]*$', '') IN ('', '+', '-')
                            THEN '0'
                            ELSE regexp_replace(s194_temperature_celsius, '\.[0-9]*$', '') END AS INTEGER)
    END AS s194_temperature_celsius,
    regexp_matches(date, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z') AS date_ok
  FROM {source}
) AS typed
WHERE date_ok
  AND event_time IS NOT NULL
  AND regexp_matches(serial_number, '\A[A-Z0-9_-]+\n?\z')
  AND regexp_matches(model, '\A[A-Za-z0-9 _.-]+\n?\z')
  AND failure IS NOT NULL
  AND vault_id IS NOT NULL
  AND s194_temperature_celsius IS NOT NULL
"""


def clean_rules_sql(source: str, keep: str = "") -> str:
    """The cleaning rules over a relation of text fields (``keep``: extra
    columns, each followed by a comma)."""
    return CLEAN_RULES_SQL.replace("{source}", source).replace("{keep}", keep)


CLEAN_READINGS_SQL = clean_rules_sql("smart_readings")

VALID_TIMESTAMPS_SQL = r"""
SELECT date, serial_number, model, failure, vault_id, s194_temperature_celsius
FROM smart_readings
WHERE regexp_matches(date, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z')
  AND try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL
"""

VALID_IDENTIFIERS_SQL = r"""
SELECT date, serial_number, model, failure, vault_id, s194_temperature_celsius
FROM smart_readings
WHERE regexp_matches(serial_number, '\A[A-Z0-9_-]+\n?\z')
  AND regexp_matches(model, '\A[A-Za-z0-9 _.-]+\n?\z')
"""

REQUIRED_FIELDS_SQL = r"""
SELECT date, serial_number, model, failure, vault_id, s194_temperature_celsius
FROM smart_readings
WHERE failure <> '' AND vault_id <> '' AND s194_temperature_celsius <> ''
"""

VAULT_RANGE_SQL = f"""
SELECT event_time, vault_id, s194_temperature_celsius
FROM ({CLEAN_READINGS_SQL}) AS clean
WHERE vault_id BETWEEN 1000 AND 1020
"""

FAILED_DISKS_SQL = f"""
SELECT event_time, vault_id, model, serial_number
FROM ({CLEAN_READINGS_SQL}) AS clean
WHERE failure
"""


def clean_readings_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events of the readings table (only the six used columns are read)."""
    use_utc(spark)
    return clean_events(checked_fields(read_readings(spark, base_dir)))


def clean_failures_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events that report a failure; other readings are left out unparsed."""
    use_utc(spark)
    raw = may_have_failed(checked_fields(read_readings(spark, base_dir)))
    return clean_events(raw).where("failure")


def clean_watched_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events of the watched vaults; readings of others are left out unparsed."""
    use_utc(spark)
    return clean_events(in_vaults(checked_fields(read_readings(spark, base_dir)), *WATCHED_VAULTS))


def valid_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose date is a well-formed timestamp with a fractional second."""
    use_utc(spark)
    return keep_valid_timestamps(checked_fields(read_readings(spark, base_dir)))


def valid_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose serial number and model match the identifier patterns."""
    return keep_valid_identifiers(checked_fields(read_readings(spark, base_dir)))


def required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that carry a failure flag, a vault and a temperature."""
    return keep_required_fields(checked_fields(read_readings(spark, base_dir)))


def clean_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated, typed clean events of the readings table."""
    return clean_readings_of(spark, base_dir)


def vault_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings of the vaults the temperature query watches."""
    return watched_vaults(clean_watched_of(spark, base_dir))


def failed_disks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings that report a disk failure, in every vault."""
    return clean_failures_of(spark, base_dir).select("event_time", "vault_id", "model", "serial_number")
