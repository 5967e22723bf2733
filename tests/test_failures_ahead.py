"""Failure precursors against all pairs, and the risk model on made-up disks."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from diskpulse.operators.precursors import separations
from diskpulse.plans.failures_ahead import disk_failure_risk, failure_precursors
from diskpulse.schemas import DAY_MS
from tests.rows import reading, readings_df

DAY0 = dt.datetime(2023, 4, 1)


def day_reading(serial: str, day: int, **fields) -> tuple:
    return reading(date=f"{DAY0 + dt.timedelta(days=day):%Y-%m-%dT00:00:00.0}", serial_number=serial, **fields)


def test_separations_equal_all_pairs(spark, tmp_path):
    rng = random.Random(1)
    rows = [(key, float(rng.randrange(12)), rng.random() < 0.3) for key in "abc" for _ in range(60)] + [("d", 1.0, True)]
    frame = spark.createDataFrame(rows, "key string, value double, fails boolean").repartition(7)
    counts = frame.groupBy("key", "value").agg(F.count_if("fails").alias("failing"), F.count_if(~F.col("fails")).alias("other"))
    found = {r.key: r for r in separations(counts, ["key"], str(tmp_path)).collect()}
    assert set(found) == set("abc")
    for key, row in found.items():
        failing = [v for k, v, fails in rows if k == key and fails]
        other = [v for k, v, fails in rows if k == key and not fails]
        won = sum((f > o) + (f == o) / 2 for f in failing for o in other)
        assert (row.failing_readings, row.other_readings) == (len(failing), len(other))
        assert row.separation == pytest.approx(won / len(failing) / len(other), rel=1e-12)


def test_only_the_week_before_the_first_failure_counts(spark, tmp_path):
    rows = [day_reading("F1", d, failure="1" if d in (10, 12) else "0", s5_reallocated_sector_count=str(d)) for d in range(15)]
    rows += [day_reading("W1", d, s5_reallocated_sector_count=t) for d, t in enumerate(["4.0", "04.5", "", "x", "1e3", "-1"])]
    readings_df(spark, rows).write.parquet(str(tmp_path / "smart_readings.parquet"))
    row = failure_precursors(spark, str(tmp_path)).where("attribute = 's5_reallocated_sector_count'").first()
    # Failing: days 4 to 10; others: days 0 to 3 and the readable values of the other disk.
    assert (row.failing_readings, row.other_readings) == (7, 4 + 3)
    assert row.separation == pytest.approx((7 * 5 + 6.5 + 6) / 49)


def fleet(rng, fails_above: bool) -> list[tuple]:
    """Disks of which those past a threshold of one attribute fail within days."""
    rows = []
    for disk in range(150):
        doomed = disk < 30
        last = 12 if doomed else 20
        for day in range(last + 1):
            near = doomed and last - day <= 7 or not doomed and disk % 10 == 0 and day == 20
            level = rng.randint(50, 90) if near == fails_above else rng.randint(0, 40)
            fields = {"s187_reported_uncorrectable_errors": str(level), "s9_power_on_hours": str(rng.randrange(9999)), "s7_seek_error_rate": rng.choice(["", "n/a", "3"])}
            rows.append(day_reading(f"D{disk}", day, failure=str(int(doomed and day == last)), **fields))
    return rows


@pytest.mark.parametrize("fails_above", [True, False])
def test_disks_past_a_telling_threshold_have_the_higher_risks(spark, tmp_path, fails_above):
    rows = fleet(random.Random(2), fails_above)
    readings_df(spark, rows).write.parquet(str(tmp_path / "smart_readings.parquet"))
    found = disk_failure_risk(spark, str(tmp_path), str(tmp_path / "skill")).collect()
    assert {r.serial_number for r in found} == {f"D{i}" for i in range(30, 150)}
    assert {r.day_ts for r in found} == {int(DAY0.replace(tzinfo=dt.UTC).timestamp()) * 1000 + 20 * DAY_MS}
    at_risk = [r.risk for r in found if int(r.serial_number[1:]) % 10 == 0]
    assert min(at_risk) > max(r.risk for r in found if int(r.serial_number[1:]) % 10)
    # Learning readings: 12 days of failing disks, of which seven tell, and 14 of the others.
    share = 30 * 7 / (30 * 12 + 120 * 14)
    assert sum(r.risk for r in found) / len(found) == pytest.approx(share, rel=0.01)
    assert spark.read.parquet(str(tmp_path / "skill")).first().separation > 0.99


def test_without_failures_every_disk_still_has_a_row(spark, tmp_path):
    rows = [day_reading(f"D{i}", d, s194_temperature_celsius="30.0") for i in range(3) for d in range(9)]
    readings_df(spark, rows).write.parquet(str(tmp_path / "smart_readings.parquet"))
    assert [r.risk for r in disk_failure_risk(spark, str(tmp_path)).collect()] == [0.0] * 3
    os.makedirs(tmp_path / "none")
    readings_df(spark, []).write.parquet(str(tmp_path / "none" / "smart_readings.parquet"))
    assert disk_failure_risk(spark, str(tmp_path / "none")).collect() == []
