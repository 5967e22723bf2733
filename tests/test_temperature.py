"""Vault temperature statistics: values, windows and roll-ups."""

from __future__ import annotations

import datetime as dt
import math

from diskpulse.operators.cleaning import first_day
from diskpulse.operators.temperature import (
    pooled_from_daily_statistics,
    vault_temperature,
    vault_temperature_outputs,
    vault_temperature_whole_period,
)
from diskpulse.plans import temperature as plans
from diskpulse.schemas import CLEAN_EVENT_SCHEMA, DAY_MS, TEMPERATURE_OUTPUTS
from tests.compare import same_rows

APRIL_1 = dt.datetime(2023, 4, 1)


def events(spark, rows):
    """Clean events: (time, vault, temperature); other fields made up."""
    return spark.createDataFrame(
        [(t, "SN", "M", False, v, temp) for t, v, temp in rows], CLEAN_EVENT_SCHEMA
    )


def stats(df):
    return {(r.ts, r.vault_id): (r["count"], r.mean_s194, r.stddev_s194) for r in df.collect()}


def test_count_mean_and_sample_deviation(spark):
    rows = [(APRIL_1, 1000, t) for t in (20, 22, 24)]
    rows += [(APRIL_1, 1010, 25), (APRIL_1, 1010, 25), (APRIL_1, 1020, 30)]
    rows += [(APRIL_1, 999, 40), (APRIL_1, 1021, 40)]
    got = stats(vault_temperature(events(spark, rows), DAY_MS))
    day = 1680307200000
    assert set(got) == {(day, 1000), (day, 1010), (day, 1020)}
    assert got[(day, 1000)] == (3, 22.0, 2.0)
    assert got[(day, 1010)] == (2, 25.0, 0.0)
    count, mean, sd = got[(day, 1020)]
    assert (count, mean) == (1, 30.0) and math.isnan(sd)


def test_window_starts_are_epoch_aligned(spark):
    rows = [(APRIL_1 + dt.timedelta(hours=5), 1000, 20)]
    df = events(spark, rows)
    assert list(stats(vault_temperature(df, DAY_MS))) == [(1680307200000, 1000)]
    assert list(stats(vault_temperature(df, 3 * DAY_MS))) == [(1680134400000, 1000)]
    assert list(stats(vault_temperature(df, 23 * DAY_MS))) == [(1679184000000, 1000)]
    origin = 1680307200000
    assert list(stats(vault_temperature(df, 23 * DAY_MS, origin))) == [(origin, 1000)]


def test_windows_are_half_open(spark):
    rows = [(APRIL_1 + dt.timedelta(days=1), 1000, 20), (APRIL_1, 1000, 30)]
    got = stats(vault_temperature(events(spark, rows), DAY_MS))
    assert got[(1680307200000, 1000)][0] == 1
    assert got[(1680393600000, 1000)][0] == 1


def test_whole_period_starts_on_first_day_of_any_vault(spark):
    rows = [
        (APRIL_1 + dt.timedelta(hours=7), 1500, 20),
        (APRIL_1 + dt.timedelta(days=2, hours=3), 1000, 20),
        (APRIL_1 + dt.timedelta(days=9), 1000, 24),
    ]
    clean = events(spark, rows)
    got = stats(vault_temperature_whole_period(clean, first_day(clean)))
    assert list(got) == [(1680307200000, 1000)]
    assert got[(1680307200000, 1000)][:2] == (2, 22.0)


def test_multi_window_rows_equal_single_window_jobs(spark, sf01_dir):
    multi = plans.vault_temperature_multi(spark, sf01_dir)
    for name, days in TEMPERATURE_OUTPUTS:
        single = getattr(plans, {1: "vault_temperature_1d", 3: "vault_temperature_3d",
                                 23: "vault_temperature_23d"}[days])(spark, sf01_dir)
        part = multi.where(multi.output == name).drop("output")
        assert not same_rows(part.collect(), single.collect(), rel=1e-12)


def test_roll_up_from_daily_rows_equals_direct_windows(spark, sf01_dir):
    pooled = plans.vault_temperature_from_daily(spark, sf01_dir).collect()
    direct = (
        vault_temperature_outputs(
            plans.clean_readings_of(spark, sf01_dir), TEMPERATURE_OUTPUTS[1:]
        ).collect()
    )
    assert not same_rows(pooled, direct, rel=1e-9)


def test_pooled_statistics_of_hand_made_days(spark):
    daily = spark.createDataFrame(
        [(1680393600000, 1000, 3, 22.0, 2.0), (1680480000000, 1000, 1, 30.0, float("nan"))],
        "ts bigint, vault_id int, count bigint, mean_s194 double, stddev_s194 double",
    )
    row = pooled_from_daily_statistics(daily, [("query1_3days", 3)]).collect()[0]
    values = [20, 22, 24, 30]
    mean = sum(values) / 4
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / 3)
    assert row["count"] == 4 and math.isclose(row.mean_s194, mean)
    assert math.isclose(row.stddev_s194, sd, rel_tol=1e-12)


def test_row_order_and_partitioning_change_nothing(spark, sf01_dir):
    clean = plans.clean_readings_of(spark, sf01_dir)
    base = vault_temperature(clean, 3 * DAY_MS).collect()
    shuffled = vault_temperature(clean.repartition(13).orderBy("serial_number"), 3 * DAY_MS)
    assert not same_rows(shuffled.collect(), base, rel=1e-12)
