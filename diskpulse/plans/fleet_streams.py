"""Streams that keep a picture of the fleet up to date, late messages included, run over the raw topic to its end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diskpulse.operators.history import NUMBER_PATTERN
from diskpulse.operators.publishing import raw_to_events
from diskpulse.plans.cleaning import clean_rules_sql
from diskpulse.plans.messages import raw_decode_sql
from diskpulse.schemas import ATTRIBUTES, DAY_MS, READING_COLUMNS
from diskpulse.session import scratch_dir, use_utc
from diskpulse.sources.tables import DISK_MESSAGES, table_path
from diskpulse.sources.topics import file_or_folder, read_folder_topic
from diskpulse.streaming import disks_out, readings_table

_KEEP = "msg_time, msg_id, value, "
_MESSAGES_SQL = clean_rules_sql(f"({raw_decode_sql(_KEEP.rstrip(', '))}) AS raw", keep=_KEEP)

STREAM_DISKS_OUT_SQL = f"""
WITH failed AS (
  SELECT model, serial_number, epoch_ms(event_time) AS failed_at, vault_id
  FROM ({_MESSAGES_SQL}) AS events WHERE failure
  QUALIFY row_number() OVER (PARTITION BY model, serial_number ORDER BY event_time, vault_id) = 1
)
SELECT model, serial_number, vault_id, failed_at,
       (SELECT count(*) FROM failed b WHERE b.vault_id = a.vault_id
          AND b.failed_at BETWEEN a.failed_at - {3 * DAY_MS - 1} AND a.failed_at) AS disks_out
FROM failed a
"""


def _attribute_sql(name: str) -> str:
    text = f"json_extract_string(value, '$[{READING_COLUMNS.index(name)}]')"
    return f"CASE WHEN regexp_matches({text}, '{NUMBER_PATTERN}') AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END AS {name}"


STREAM_READINGS_TABLE_SQL = f"""
WITH events AS (SELECT *, event_time::DATE AS day FROM ({_MESSAGES_SQL}) AS kept),
latest AS (
  SELECT *, bool_or(failure) OVER (PARTITION BY day, model, serial_number) AS failed
  FROM events
  QUALIFY row_number() OVER (PARTITION BY day, model, serial_number ORDER BY event_time DESC, msg_time DESC, msg_id DESC) = 1
)
SELECT day, model, serial_number, vault_id, failed AS failure, {", ".join(map(_attribute_sql, ATTRIBUTES))}
FROM latest
"""


def stream_disks_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every failed disk, how many disks of its vault were out when it failed."""
    use_utc(spark)
    out_dir = scratch_dir(spark, "disks-out")
    topic = read_folder_topic(spark, file_or_folder(table_path(base_dir, DISK_MESSAGES)))
    disks_out.start(spark, topic, raw_to_events, out_dir, f"{out_dir}/checkpoint").awaitTermination()
    return disks_out.read_disks_out(spark, out_dir)


def stream_readings_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table of the fleet: one row a disk and day with all S.M.A.R.T. attributes."""
    use_utc(spark)
    out_dir = scratch_dir(spark, "readings-table")
    topic = read_folder_topic(spark, file_or_folder(table_path(base_dir, DISK_MESSAGES)))
    readings_table.start(spark, topic, out_dir, f"{out_dir}/checkpoint").awaitTermination()
    return readings_table.read_readings_table(spark, out_dir)
