"""Failure rates per vault and drive life tables on hand-made readings."""

from __future__ import annotations

import datetime as dt
import math

from diskpulse.operators.fleet import daily_failure_rate, drive_life_table
from diskpulse.schemas import CLEAN_EVENT_SCHEMA

DAY = dt.datetime(2023, 4, 2, 6)


def test_rate_counts_distinct_reporting_disks(spark):
    # Made-up disks: A reports twice and fails once, B and C report once, D in another vault.
    rows = [
        (DAY, "A", "M", False, 1000, 30),
        (DAY, "A", "M", True, 1000, 30),
        (DAY, "B", "M", False, 1000, 31),
        (DAY, "C", "M", True, 1000, 29),
        (DAY, "D", "M", False, 1001, 28),
    ]
    df = spark.createDataFrame(rows, CLEAN_EVENT_SCHEMA)
    got = {r.vault_id: (r.disks_reporting, r.failures, r.failures_per_1000) for r in daily_failure_rate(df).collect()}
    assert got == {1000: (3, 2, 2000 / 3), 1001: (1, 0, 0.0)}


def test_life_table_ends_a_disk_at_its_first_failure(spark):
    # Made-up disks: A fails on its second day and reports on, B turns one year old, C has no readable hours.
    def row(disk, day, failed, hours):
        return (DAY + dt.timedelta(days=day), disk, "M", failed, 1000, 30, hours)

    rows = [
        row("A", 0, False, "10.0"), row("A", 1, True, "34"), row("A", 1, True, "34"), row("A", 2, False, "58"),
        row("B", 0, False, "8759.9"), row("B", 1, False, "8760"), row("B", 1, False, "-1"),
        row("C", 0, False, "n/a"), row("C", 1, False, "1000000.1"), row("C", 2, False, None),
    ]
    df = spark.createDataFrame(rows, CLEAN_EVENT_SCHEMA.simpleString()[7:-1] + ",s9_power_on_hours:string")
    got = {r.age_years: r[2:] for r in drive_life_table(df).collect()}
    rate = 365 / 3
    assert got == {0: (3, 1, rate, math.exp(-rate)), 1: (1, 0, 0.0, math.exp(-rate)), None: (3, 0, 0.0, None)}
