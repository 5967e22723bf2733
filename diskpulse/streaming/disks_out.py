"""Continuous watch on how many disks of each vault are out, corrected by late messages.

Each batch of messages adds its failures to those known, counts again and publishes the
rows that are new or have changed.  The order of messages makes no difference, so a
backlog is read in plain batches.

Layout under ``out_dir``::

    failures/slot=<0 or 1>/    every failed disk after a batch, with the count published last
    published/batch_id=<n>/    new and corrected rows of batch n

Even and odd batches write to different slots.  So the failures before a batch stay whole
until the next one, and a batch that is done again starts from the same and replaces what
it published.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskpulse.operators.redundancy import DISK, count_disks_out, first_failure_times
from diskpulse.streaming.tables import read_job_table, write_batch

COLUMNS = [*DISK, "vault_id", "failed_at", "disks_out"]
FAILURE_SCHEMA = "model string, serial_number string, vault_id int, failed_at long, disks_out long, changed boolean"
PUBLISHED_SCHEMA = "model string, serial_number string, vault_id int, failed_at long, disks_out long, batch_id long"


def process_batch(spark: SparkSession, out_dir: str, events: DataFrame, batch_id: int, days: int = 3) -> None:
    """Add the failures among clean ``events`` and publish what they change."""
    known = read_job_table(spark, f"{out_dir}/failures/slot={(batch_id - 1) % 2}", FAILURE_SCHEMA)
    known = known if batch_id else known.limit(0)
    first = F.struct("failed_at", "vault_id").alias("first")
    rows = known.select(*DISK, first, first.alias("was"), F.col("disks_out").alias("were_out"))
    rows = rows.unionByName(first_failure_times(events), allowMissingColumns=True)
    merged = rows.groupBy(*DISK).agg(F.min("first").alias("first"), F.max("was").alias("was"), F.max("were_out").alias("were_out"))
    counted = count_disks_out(merged.select(*DISK, "first.*", "was", "were_out"), days)
    same = F.struct("failed_at", "vault_id").eqNullSafe(F.col("was")) & F.col("disks_out").eqNullSafe(F.col("were_out"))
    path = f"{out_dir}/failures/slot={batch_id % 2}"
    counted.select(*COLUMNS, (~same).alias("changed")).write.mode("overwrite").parquet(path)
    changed = spark.read.schema(FAILURE_SCHEMA).parquet(path).where("changed")
    write_batch(changed.select(*COLUMNS, F.lit(batch_id).cast("long").alias("batch_id")), f"{out_dir}/published", ["batch_id"])


def start(
    spark: SparkSession,
    messages: DataFrame,
    to_events: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Start the watch on a stream of messages, or go on where it stopped; returns the running query."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, out_dir, to_events(batch), batch_id)

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_disks_out(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last published row of every failed disk."""
    published = read_job_table(spark, f"{out_dir}/published", PUBLISHED_SCHEMA)
    last = F.max_by(F.struct("vault_id", "failed_at", "disks_out"), "batch_id").alias("last")
    return published.groupBy(*DISK).agg(last).select(*DISK, "last.*")
