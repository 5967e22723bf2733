"""Alerts for disks that stop reporting, as a stream over a topic kept as files.

The job keeps one row a disk: its last_seen, its vault and whether it has failed.  Each
run of messages (see :func:`diskpulse.sources.topics.follow_in_order`) is judged
against them as a whole (see :mod:`diskpulse.operators.silence`), so alerts don't depend
on how the topic is cut into runs.

Layout under ``out_dir``::

    alerts/batch_id=<n>/             alerts of run n
    disks/since=<m>/slot=<0 or 1>/   all disks after a run, of the process that began with run m
    progress/since=<m>/slot=<0 or 1>/    the run, and the clock after it

The two slots take turns: the disks before a run stay whole until the run's progress is
written, which comes last.  A run that stopped before that is done again from them and
replaces its own alerts.  So a restart reads two small files a process, however many
runs there were.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from diskpulse.operators.silence import clock_arrivals, fold_readings, last_sightings, new_silences, sightings
from diskpulse.schemas import DAY_MS
from diskpulse.sources.topics import FolderTopic, follow_in_order
from diskpulse.streaming.tables import read_job_table, write_batch

ALERT_SCHEMA = "model string, serial_number string, last_seen long, vault_id int, batch_id long"
DISK_SCHEMA = "model string, serial_number string, last_seen long, vault_id int, out boolean"
PROGRESS_SCHEMA = "run long, clock long, since long, slot int"


@dataclass(frozen=True)
class Progress:
    """The last finished run, the clock after it and where its disks are."""

    run: int = -1
    clock: int | None = None
    since: int = -1
    slot: int = 0


@dataclass(frozen=True)
class SilenceAlerts:
    """Where the job keeps its state and alerts, and after how many days a disk is silent."""

    out_dir: str
    days: int = 3

    def path(self, *parts: str) -> str:
        return "/".join([self.out_dir.rstrip("/"), *parts])


def last_progress(spark: SparkSession, job: SilenceAlerts) -> Progress:
    row = read_job_table(spark, job.path("progress"), PROGRESS_SCHEMA).orderBy(F.desc("run")).first()
    return Progress(row.run, row.clock, row.since, row.slot) if row else Progress()


def process_run(spark: SparkSession, job: SilenceAlerts, events: DataFrame, number: int, last: Progress, since: int) -> Progress:
    """Judge the next run of clean events; returns the progress after it.

    ``events`` holds ``msg_time``, ``msg_id`` and the clean event fields.
    """
    slot = 1 - last.slot if last.since == since else 0
    known = read_job_table(spark, job.path("disks", f"since={last.since}", f"slot={last.slot}"), DISK_SCHEMA)
    folded = fold_readings(events).persist(StorageLevel.MEMORY_AND_DISK)
    seen = sightings(folded, known).persist(StorageLevel.MEMORY_AND_DISK)
    after_ms = job.days * DAY_MS
    # Small as a rule.  Kept, so that Spark knows its size and can split a time that many disks share.
    reached = clock_arrivals(seen, folded, last.clock, after_ms).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        newest = folded.agg(F.max("seen")).first()[0]
        clock = max((t for t in (last.clock, newest) if t is not None), default=None)
        if newest is not None:
            alerts = new_silences(seen, reached, last.clock, after_ms)
            write_batch(alerts.withColumn("batch_id", F.lit(number).cast("long")), job.path("alerts"), ["batch_id"])
        last_sightings(seen).write.mode("overwrite").parquet(job.path("disks", f"since={since}", f"slot={slot}"))
        done = Progress(number, clock, since, slot)
        row = spark.createDataFrame([(done.run, done.clock)], "run long, clock long")
        row.coalesce(1).write.mode("overwrite").parquet(job.path("progress", f"since={since}", f"slot={slot}"))
        return done
    finally:
        reached.unpersist()
        seen.unpersist()
        folded.unpersist()


def start(
    spark: SparkSession,
    topic: FolderTopic,
    to_events: Callable[[DataFrame], DataFrame],
    job: SilenceAlerts,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Start the alerts from the topic's first message, or where they stopped; returns the running query.

    ``to_events`` turns messages into clean events that keep ``msg_time`` and ``msg_id``.
    """
    last = last_progress(spark, job)
    since: int | None = None

    def each_run(messages: DataFrame, number: int) -> None:
        nonlocal last, since
        if number <= last.run:
            return
        since = number if since is None else since
        last = process_run(spark, job, to_events(messages), number, last, since)

    return follow_in_order(spark, topic, each_run, checkpoint_dir, available_now)


def read_alerts(spark: SparkSession, job: SilenceAlerts) -> DataFrame:
    """Every alert so far: model, serial_number, last_seen and vault_id."""
    return read_job_table(spark, job.path("alerts"), ALERT_SCHEMA).drop("batch_id")
