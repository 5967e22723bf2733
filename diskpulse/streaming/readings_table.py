"""The fleet's history as a table that grows with the raw topic.

Each batch of messages is folded to one row a disk and day and written as a partition of
its own, ``rows/batch_id=<n>/``.  Nothing written is changed later: a late message adds a row,
and readers fold the rows of a disk and day.  So the table is complete at any time, a batch
costs as much as its own messages, and one that is done again replaces its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskpulse.operators.history import fold_rows, message_rows, typed_history
from diskpulse.schemas import ATTRIBUTES
from diskpulse.streaming.tables import read_job_table, write_batch

_LATEST = ", ".join(["event_time: timestamp, msg_time: timestamp, msg_id: bigint, vault_id: int", *[f"{a}: double" for a in ATTRIBUTES]])
ROW_SCHEMA = f"day date, model string, serial_number string, failure boolean, latest struct<{_LATEST}>, batch_id long"


def start(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start to fill the table from a stream of raw messages, or go on where it stopped; returns the running query."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # In the order of days, so that a reader of few days skips most of a file.
        rows = fold_rows(message_rows(batch)).sortWithinPartitions("day").withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_batch(rows, f"{out_dir}/rows", ["batch_id"], clustered=False)

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_readings_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table as it stands: day, disk, vault, failure and all attributes."""
    return typed_history(fold_rows(read_job_table(spark, f"{out_dir}/rows", ROW_SCHEMA)))
