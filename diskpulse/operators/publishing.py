"""Messages the jobs publish: replayed readings, clean events, report rows.

Shared by the batch jobs and their streaming forms, so both publish exactly
the same messages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskpulse.functions.cells import wide_ranking_columns
from diskpulse.operators.cleaning import broken_fields, clean_events, keep_valid_timestamps
from diskpulse.schemas import READING_COLUMNS
from diskpulse.sources import messages as codec

MESSAGE_COLUMNS = ("msg_id", "msg_time")
TEMPERATURE_PREFIX = "query1"
RANKING_PREFIX = "query2"
#: Each replayed file has 2^33 message ids of its own.
_ROW_BITS = 33


def replay_messages(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Readings with a well-formed date, each as a raw JSON-array message."""
    return keep_valid_timestamps(readings).select(*keep, codec.encode_raw_reading(READING_COLUMNS).alias("value"))


def replay_in_order(readings: DataFrame, files: Sequence[str], after: tuple[datetime, int] | None = None) -> DataFrame:
    """Raw messages with ``msg_id`` and ``msg_time`` in the order of files and their rows.

    ``readings`` come straight from headed CSV files, their path in ``file``; ``files``
    are the paths, which go by name.  Spark deals files out by size, but never splits
    one, so a row's running number within its task orders the rows of a file.  All
    messages have the time of the replay.  They follow the message whose time and id
    ``after`` gives.  Readings stay where they are; only the list of files is sent to all tasks.
    """
    spark = readings.sparkSession
    places = spark.createDataFrame([(path, place) for place, path in enumerate(sorted(files))], "file string, place long")
    row = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    numbered = readings.withColumn("row", row).join(F.broadcast(places), "file")
    last_time, last_id = after or (datetime.min.replace(tzinfo=UTC), -1)
    first_id = ((last_id >> _ROW_BITS) + 1) << _ROW_BITS
    msg_id = F.lit(first_id) + F.shiftleft("place", _ROW_BITS) + F.col("row")
    now = F.lit(max(datetime.now(UTC), last_time))
    return replay_messages(numbered.withColumns({"msg_id": msg_id, "msg_time": now}), keep=MESSAGE_COLUMNS)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of messages from one replayed file, each compressed, with the time and id of its first."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        time, msg_id, part = (batch.column(i).to_numpy() for i in range(3))
        source = np.stack([time, msg_id >> _ROW_BITS, part])
        starts = np.flatnonzero(np.append(True, (source[:, 1:] != source[:, :-1]).any(axis=0))[: len(time)])
        packed = []
        for start, stop in pairwise([*starts.tolist(), len(time)]):
            values = batch.select(["value"]).slice(start, stop - start)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, values.schema, options=options) as writer:
                writer.write_batch(values)
            packed.append(sink.getvalue().to_pybytes())
        columns = [pa.array(time[starts]), pa.array(msg_id[starts]), pa.array(packed, pa.binary())]
        yield pa.record_batch(columns, names=["time", "msg_id", "messages"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for messages in batch.column(0):
            yield from pa.ipc.open_stream(messages.as_buffer())


def replayed_runs(topic: DataFrame) -> DataFrame:
    """Replayed messages, read straight from their topic's files, as compressed runs.

    The files keep the order of a replayed file's rows, so no message of another run
    lies between those of a run.
    """
    # Rows of one part of a file come in their order; its parts may come in any.
    place = [F.unix_micros("msg_time").alias("time"), "msg_id", F.col("_metadata.file_block_start").alias("part")]
    return topic.select(*place, "value").mapInArrow(_pack, "time long, msg_id long, messages binary")


def replayed_values(topic: DataFrame) -> DataFrame:
    """The ``value`` of all messages of a replay's topic, in message order.

    Whole runs are sorted: single messages would take several times the room in the
    shuffle, and in memory so much that large topics spill to disk twice.
    """
    runs = replayed_runs(topic).orderBy("time", "msg_id")
    return runs.select("messages").mapInArrow(_unpack, "value string")


def raw_to_events(messages: DataFrame, keep: Sequence[str] = MESSAGE_COLUMNS) -> DataFrame:
    """Decode and clean raw messages, keeping their id and append time."""
    return clean_events(codec.decode_raw_messages(messages, keep=keep), keep=keep)


def clean_topic_to_events(messages: DataFrame, keep: Sequence[str] = MESSAGE_COLUMNS) -> DataFrame:
    """Decode pre-cleaned messages, keeping their id and append time."""
    return codec.decode_clean_messages(messages, keep=keep)


def cleaned_messages(raw_messages: DataFrame) -> DataFrame:
    """The standalone cleaner: raw messages in, clean JSON-object messages out.

    The id and append time of each raw message are kept, so the clean topic
    has the raw topic's arrival order.
    """
    events = raw_to_events(raw_messages)
    return events.select(*MESSAGE_COLUMNS, codec.encode_clean_event().alias("value"))


def rejected_messages(raw_messages: DataFrame) -> DataFrame:
    """The raw messages that the cleaner drops, unchanged, with the fields at fault in ``reasons``.

    A message that is no readable JSON array has the one reason ``value``.
    """
    keep = [*MESSAGE_COLUMNS, "value"]
    fields = codec.raw_fields(raw_messages, keep=keep)
    reasons = F.when(F.col("readable"), broken_fields()).otherwise(F.array(F.lit("value")))
    # Out of a one-element ``inline``, so that the filter doesn't check all fields again.
    judged = fields.select(F.inline(F.array(F.struct(*keep, reasons.alias("reasons")))))
    return judged.where(F.size("reasons") > 0)


def known_topics(messages: DataFrame) -> DataFrame:
    """Messages on result topics; others are rejected (left out)."""
    return messages.where(
        F.col("topic").startswith(TEMPERATURE_PREFIX) | F.col("topic").startswith(RANKING_PREFIX)
    )


def temperature_report_rows(messages: DataFrame) -> DataFrame:
    """Decoded temperature results: ``topic`` and the five values."""
    return codec.decode_temperature_results(
        messages.where(F.col("topic").startswith(TEMPERATURE_PREFIX))
    )


def ranking_report_rows(messages: DataFrame) -> DataFrame:
    """Decoded ranking results in the 21-column layout, with ``topic``."""
    decoded = codec.decode_ranking_results(
        messages.where(F.col("topic").startswith(RANKING_PREFIX))
    )
    return decoded.select("topic", "ts", *wide_ranking_columns(F.col("ranking")))
