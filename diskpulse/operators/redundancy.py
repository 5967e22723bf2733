"""How many disks of a vault are out at once.

A disk fails once, at its first failure, and is out for some days from then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskpulse.schemas import DAY_MS

DISK = ["model", "serial_number"]


def first_failure_times(events: DataFrame) -> DataFrame:
    """``first`` failure of each disk that failed: its time ``failed_at`` in epoch ms and its vault."""
    return events.where("failure").groupBy(*DISK).agg(F.min(F.struct(F.unix_millis("event_time").alias("failed_at"), "vault_id")).alias("first"))


def count_disks_out(failures: DataFrame, days: int = 3) -> DataFrame:
    """``failures`` (one row a disk, with ``failed_at`` and ``vault_id``) with ``disks_out``.

    These are the vault's disks that failed at the same time or less than ``days`` before,
    itself included.  Failures of one time are counted before anything is sorted, and a
    vault's times are worked on in periods of ``days``, so no vault is too large.
    """
    length = days * DAY_MS
    period = F.floor(F.col("failed_at") / length)
    times = failures.groupBy("vault_id", "failed_at").agg(F.count("*").alias("n"))
    # The next period looks back into this one.
    times = times.withColumn("period", F.explode(F.array(period, period + 1)))
    before = Window.partitionBy("vault_id", "period").orderBy("failed_at").rangeBetween(1 - length, 0)
    counted = times.withColumn("disks_out", F.sum("n").over(before)).where(F.col("period") == period)
    return failures.join(counted.select("vault_id", "failed_at", "disks_out"), ["vault_id", "failed_at"])
