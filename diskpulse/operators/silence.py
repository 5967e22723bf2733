"""Disks that stop reporting without having reported a failure.

The *clock* is the greatest event time received from any disk, a disk's ``last_seen``
the greatest received from it.  Once the clock is some days past a disk's last_seen, the
disk is silent, unless it has failed.  This is judged after every message in order of
arrival, so within one batch a disk can fall silent, report again and fall silent again.

Instead of looking at all disks after each message, every last_seen is judged once.  It
holds from the message that brought it until the disk's next later reading.  The clock
makes the disk silent at one arrival, which :mod:`diskpulse.operators.lateness` finds
for all times at once.  The last_seen gives an alert if that arrival lies in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskpulse.operators.lateness import arrival, closing_arrivals

DISK = ["model", "serial_number"]
#: Times of one hour are ordered in one task: 3.6 million at most.
HOUR_MS = 3_600_000


def fold_readings(events: DataFrame) -> DataFrame:
    """One row a disk and event time: its first arrival and vault, and the arrival of its first failure."""
    return events.groupBy(*DISK, F.unix_millis("event_time").alias("seen")).agg(
        F.min(arrival()).alias("arrived"),
        F.min_by("vault_id", arrival()).alias("vault_id"),
        F.min(F.when(F.col("failure"), arrival())).alias("failed"),
    )


def sightings(folded: DataFrame, known: DataFrame) -> DataFrame:
    """Every last_seen that a disk had since the batch began, in ``seen``, and until when.

    ``folded`` comes from :func:`fold_readings`; ``known`` has each disk's last_seen and
    vault before the batch, and whether it had failed (``out``).  A last_seen from before
    the batch has no ``arrived``.  ``replaced`` is the arrival that ends it, ``failed`` the
    disk's first failure in this batch.
    """
    kind = folded.schema["arrived"].dataType
    none = F.lit(None).cast(kind)
    before = known.select(*DISK, F.col("last_seen").alias("seen"), none.alias("arrived"), "vault_id", none.alias("failed"), "out")
    rows = folded.withColumn("out", F.lit(False)).unionByName(before)
    # Nulls come first, so a disk's last_seen from before stands before its new readings.
    disk = Window.partitionBy(*DISK)
    in_order = disk.orderBy("arrived")
    rows = rows.withColumns(
        {
            "before": F.max("seen").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
            "failed": F.min("failed").over(disk),
            "out": F.bool_or("out").over(disk),
        }
    )
    later = rows.where("before is null or seen > before").drop("before")
    return later.withColumn("replaced", F.lead("arrived").over(in_order))


def last_sightings(seen: DataFrame) -> DataFrame:
    """What is known of each disk after the batch, from its :func:`sightings`."""
    out = F.col("out") | F.col("failed").isNotNull()
    return seen.where("replaced is null").select(*DISK, F.col("seen").alias("last_seen"), "vault_id", out.alias("out"))


def _silent_at(after_ms: int, clock: int | None) -> Column:
    """When the clock makes a sighting's disk silent; null if it had come so far before the batch."""
    at = F.col("seen") + F.lit(after_ms)
    return at if clock is None else F.when(at > clock, at)


def clock_arrivals(seen: DataFrame, folded: DataFrame, clock: int | None, after_ms: int) -> DataFrame:
    """For each time at which a sighting's disk falls silent: when the clock came to it in this batch."""

    def point(t: Column, first_arrival: Column, is_end: int) -> list[Column]:
        return [t.alias("t"), first_arrival.alias("first_arrival"), F.lit(is_end).alias("is_end")]

    times = folded.groupBy("seen").agg(F.min("arrived").alias("arrived"))
    times = times if clock is None else times.where(F.col("seen") > clock)
    none = F.lit(None).cast(folded.schema["arrived"].dataType)
    asked = seen.select(_silent_at(after_ms, clock).alias("t")).where("t is not null").distinct()
    return closing_arrivals(times.select(point(F.col("seen"), F.col("arrived"), 0)).union(asked.select(point(F.col("t"), none, 1))), HOUR_MS)


def new_silences(seen: DataFrame, reached: DataFrame, clock: int | None, after_ms: int) -> DataFrame:
    """The sightings after which a disk fell silent in this batch: disk, last_seen and vault.

    ``reached`` comes from :func:`clock_arrivals`; ``clock`` is its value before the batch,
    None at first.
    """
    judged = seen.where(~F.col("out")).withColumn("end_ms", _silent_at(after_ms, clock)).join(reached, "end_ms", "left")
    # The later of the two, since a reading can itself come after the clock.  A disk known
    # from before whose time had come was judged then.
    fell = F.when(F.col("end_ms").isNull(), F.col("arrived")).when(F.col("closing").isNotNull(), F.greatest("arrived", "closing"))
    judged = judged.withColumn("fell", fell).where("fell is not null")
    in_time = [F.col(c).isNull() | (F.col("fell") < F.col(c)) for c in ("replaced", "failed")]
    return judged.where(in_time[0] & in_time[1]).select(*DISK, F.col("seen").alias("last_seen"), "vault_id")
