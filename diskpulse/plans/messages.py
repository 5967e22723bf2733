"""Message topic jobs: decoding, the standalone cleaner, backfills from the
topics, and encode/decode round trips of the readings and clean events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskpulse.operators import failures as failure_ops
from diskpulse.operators import publishing
from diskpulse.operators.cleaning import clean_events
from diskpulse.operators.publishing import cleaned_messages, replay_in_order, replay_messages, replayed_values
from diskpulse.operators.temperature import vault_temperature_outputs
from diskpulse.plans.cleaning import clean_readings_of, clean_rules_sql
from diskpulse.plans.ranking import ranking_outputs_sql
from diskpulse.plans.temperature import temperature_outputs_sql
from diskpulse.schemas import (
    RANKING_OUTPUTS,
    RAW_FIELD_POSITIONS,
    READING_COLUMNS,
    TEMPERATURE_OUTPUTS,
)
from diskpulse.session import scratch_dir, use_utc
from diskpulse.sources import messages as codec
from diskpulse.sources.csv_files import read_text_csv, read_whole_csv, write_text_csv
from diskpulse.sources.results import write_topic
from diskpulse.sources.topics import MESSAGE_SCHEMA
from diskpulse.sources.tables import (
    read_clean_messages,
    read_disk_messages,
    read_readings,
)

_RAW_FIELDS_SQL = ",\n  ".join(
    f"json_extract_string(value, '$[{pos}]') AS {name}"
    for name, pos in RAW_FIELD_POSITIONS.items()
)

def raw_decode_sql(keep: str = "msg_id") -> str:
    """Raw messages: a JSON array of at least 26 strings or bare numbers."""
    return f"""
SELECT {keep},
  {_RAW_FIELDS_SQL}
FROM disk_messages
WHERE CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'ARRAY'
           THEN json_array_length(value) >= 26
                AND list_bool_and(list_transform(json_extract(value, '$[*]'),
                    lambda x: json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')))
           ELSE false END
"""


RAW_MESSAGE_DECODE_SQL = raw_decode_sql()

CLEAN_DISK_MESSAGES_SQL = f"""
SELECT msg_id, epoch_ms(event_time) AS timestamp, serial_number, model, failure, vault_id,
       s194_temperature_celsius
FROM ({clean_rules_sql(f"({RAW_MESSAGE_DECODE_SQL}) AS raw", keep="msg_id, ")}) AS clean
"""

REJECTED_MESSAGES_SQL = rf"""
SELECT m.msg_id, m.value,
       CASE WHEN r.msg_id IS NULL THEN ['value'] ELSE list_filter([
         CASE WHEN NOT coalesce(regexp_matches(r.date, '\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{1,6}}\z')
                       AND try_strptime(r.date, '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL, false) THEN 'date' END,
         CASE WHEN NOT coalesce(regexp_matches(r.serial_number, '\A[A-Z0-9_-]+\n?\z'), false) THEN 'serial_number' END,
         CASE WHEN NOT coalesce(regexp_matches(r.model, '\A[A-Za-z0-9 _.-]+\n?\z'), false) THEN 'model' END,
         CASE WHEN NOT coalesce(regexp_matches(r.failure, '\A[+-]?[0-9]+\z'), false) THEN 'failure' END,
         CASE WHEN NOT coalesce(regexp_matches(r.vault_id, '\A[+-]?[0-9]+\z')
                       AND TRY_CAST(r.vault_id AS INTEGER) IS NOT NULL, false) THEN 'vault_id' END,
         CASE WHEN NOT coalesce(regexp_matches(r.s194_temperature_celsius, '\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z'), false)
              THEN 's194_temperature_celsius' END], lambda x: x IS NOT NULL) END AS reasons
FROM disk_messages m
LEFT JOIN ({RAW_MESSAGE_DECODE_SQL}) AS r ON r.msg_id = m.msg_id
WHERE m.msg_id NOT IN (SELECT msg_id FROM ({CLEAN_DISK_MESSAGES_SQL}) AS clean)
"""


def decode_clean_sql(keep: str = "msg_id") -> str:
    """Pre-cleaned events: every key present with the right JSON kind."""
    return f"""
SELECT {keep},
       make_timestamp(json_extract(value, '$.timestamp')::BIGINT * 1000) AS event_time,
       json_extract_string(value, '$.serial_number') AS serial_number,
       json_extract_string(value, '$.model') AS model,
       json_extract(value, '$.failure')::BOOLEAN AS failure,
       json_extract(value, '$.vault_id')::INTEGER AS vault_id,
       json_extract(value, '$.s194_temperature_celsius')::INTEGER AS s194_temperature_celsius
FROM clean_messages
WHERE CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
           THEN coalesce(json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT'), false)
            AND coalesce(json_type(value, '$.serial_number') = 'VARCHAR', false)
            AND coalesce(json_type(value, '$.model') = 'VARCHAR', false)
            AND coalesce(json_type(value, '$.failure') = 'BOOLEAN', false)
            AND coalesce(json_type(value, '$.vault_id') IN ('BIGINT', 'UBIGINT'), false)
            AND coalesce(json_type(value, '$.s194_temperature_celsius') IN ('BIGINT', 'UBIGINT'), false)
           ELSE false END
"""


DECODE_CLEAN_MESSAGES_SQL = decode_clean_sql()

_MESSAGE_EVENTS_SQL = f"""
SELECT make_timestamp(timestamp * 1000) AS event_time, serial_number, model, failure, vault_id,
       s194_temperature_celsius
FROM ({CLEAN_DISK_MESSAGES_SQL}) AS m
"""
VAULT_TEMPERATURE_MESSAGES_SQL = temperature_outputs_sql(_MESSAGE_EVENTS_SQL)
FAILURE_RANKING_MESSAGES_SQL = ranking_outputs_sql(_MESSAGE_EVENTS_SQL)
VAULT_TEMPERATURE_PRECLEANED_SQL = temperature_outputs_sql(DECODE_CLEAN_MESSAGES_SQL)
FAILURE_RANKING_PRECLEANED_SQL = ranking_outputs_sql(DECODE_CLEAN_MESSAGES_SQL)

CLEAN_JSON_ROUNDTRIP_SQL = clean_rules_sql("smart_readings")


# --------------------------------------------------------------------------
# Decoding and cleaning of the topics
# --------------------------------------------------------------------------


def raw_message_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw messages with the seven used positions named, as text."""
    return codec.decode_raw_messages(read_disk_messages(spark, base_dir))


def clean_message_events(messages: DataFrame) -> DataFrame:
    """Standalone cleaner: decode raw messages and clean them.

    Returns ``msg_id``, ``event_time`` and the clean event fields.
    """
    return clean_events(codec.decode_raw_messages(messages), keep=("msg_id",))


def as_clean_event_rows(events: DataFrame) -> DataFrame:
    """Clean events with the time as epoch milliseconds (``timestamp``)."""
    return events.select(
        "msg_id",
        F.unix_millis("event_time").alias("timestamp"),
        "serial_number",
        "model",
        "failure",
        "vault_id",
        "s194_temperature_celsius",
    )


def clean_disk_messages(spark: SparkSession, base_dir: str, clean_topic: str | None = None) -> DataFrame:
    """The standalone cleaner as a batch job: the raw topic from its first
    message, each clean row published as a JSON object to the clean topic
    (a new folder below the checkpoint folder when not given, written without
    a shuffle so arrival order is kept per file); returns the published
    events decoded."""
    use_utc(spark)
    clean_topic = clean_topic or f"{scratch_dir(spark, 'clean-topic')}/messages"
    write_topic(cleaned_messages(read_disk_messages(spark, base_dir)), clean_topic)
    published = spark.read.schema(MESSAGE_SCHEMA).parquet(clean_topic)
    return as_clean_event_rows(codec.decode_clean_messages(published))


def rejected_messages(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """Publish the raw messages that the cleaner drops to a topic of their own, with the reasons.

    The topic is a new folder below the checkpoint folder when not given.
    """
    use_utc(spark)
    topic = topic or f"{scratch_dir(spark, 'rejected-topic')}/messages"
    dropped = publishing.rejected_messages(read_disk_messages(spark, base_dir))
    write_topic(dropped, topic)
    return spark.read.schema(dropped.schema).parquet(topic).select("msg_id", "value", "reasons")


def decode_clean_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed events of the pre-cleaned topic, not validated again."""
    return codec.decode_clean_messages(read_clean_messages(spark, base_dir))


# --------------------------------------------------------------------------
# Backfills from the topics
# --------------------------------------------------------------------------


def _message_events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_message_events(read_disk_messages(spark, base_dir))


def vault_temperature_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature statistics at all three window sizes from the raw topic."""
    return vault_temperature_outputs(_message_events(spark, base_dir), TEMPERATURE_OUTPUTS)


def failure_ranking_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rankings at all three window sizes from the raw topic."""
    daily = failure_ops.daily_failures(_message_events(spark, base_dir))
    return failure_ops.failure_ranking_by_output(daily, RANKING_OUTPUTS)


def vault_temperature_precleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature statistics at all three window sizes from the clean topic."""
    use_utc(spark)
    events = decode_clean_messages(spark, base_dir)
    return vault_temperature_outputs(events, TEMPERATURE_OUTPUTS)


def failure_ranking_precleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rankings at all three window sizes from the clean topic."""
    use_utc(spark)
    daily = failure_ops.daily_failures(decode_clean_messages(spark, base_dir))
    return failure_ops.failure_ranking_by_output(daily, RANKING_OUTPUTS)


# --------------------------------------------------------------------------
# Replay and round trips
# --------------------------------------------------------------------------


def replay_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the readings table as raw messages (``value``)."""
    use_utc(spark)
    return replay_messages(read_readings(spark, base_dir))


def replay_file(spark: SparkSession, csv_path: str, raw_topic: str) -> DataFrame:
    """Replay headed readings files: every field read as text, rows with a
    well-formed date published to the raw topic folder with ids in file and row
    order; returns the topic's messages in that order."""
    use_utc(spark)
    readings = read_whole_csv(spark, csv_path, keep_empty_strings=True)
    messages = replay_in_order(readings.withColumn("file", F.input_file_name()), readings.inputFiles())
    write_topic(messages, raw_topic)
    return replayed_values(spark.read.schema(MESSAGE_SCHEMA).parquet(raw_topic))


def raw_json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every reading as a raw message and decode it again."""
    readings = read_readings(spark, base_dir)
    encoded = readings.select(codec.encode_raw_reading(READING_COLUMNS).alias("value"))
    return codec.decode_raw_messages(encoded, keep=())


def clean_json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode clean events as JSON objects and decode them again."""
    clean = clean_readings_of(spark, base_dir)
    encoded = clean.select(codec.encode_clean_event().alias("value"))
    return codec.decode_clean_messages(encoded, keep=())


def csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the readings as a headed CSV data set and read it back as text.

    The files go to a new folder below the session's checkpoint folder.
    """
    path = f"{scratch_dir(spark, 'readings-csv')}/readings"
    write_text_csv(read_readings(spark, base_dir), path)
    return read_text_csv(spark, path)
