"""Failure ranking: worst day per vault, ties, the cut at ten and its laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st
from diskpulse.operators import failures as ops
from diskpulse.plans import ranking as plans
from diskpulse.schemas import CLEAN_EVENT_SCHEMA, DAY_MS, RANKING_OUTPUTS
from tests.compare import same_rows

DAY = {d: dt.datetime(2023, 4, d) for d in range(1, 30)}
WINDOW_0402 = 1680393600000


def failures(spark, rows):
    """Failed disks (day, vault, serial), all of made-up model ``M``."""
    return spark.createDataFrame(
        [(DAY[d] + dt.timedelta(hours=1), s, "M", True, v, 30) for d, v, s in rows],
        CLEAN_EVENT_SCHEMA,
    )


CASE = [
    (2, 1001, "A"), (2, 1001, "A"), (2, 1001, "B"), (2, 1002, "C"),
    (3, 1001, "G"), (3, 1001, "H"), (3, 1001, "I"), (3, 1002, "D"), (3, 1002, "E"), (3, 1003, "F"),
    (4, 1000, "J"), (4, 1000, "K"),
]


def ranking_of(spark, rows, days=3):
    daily = ops.daily_failures(failures(spark, rows))
    return {r.ts: r.ranking for r in ops.failure_ranking(daily, days * DAY_MS).collect()}


def test_worst_day_ties_and_disks(spark):
    ranking = ranking_of(spark, CASE)[WINDOW_0402]
    got = [(e.vault_id, e.failures, [(d.model, d.serial_number) for d in e.disks]) for e in ranking]
    assert got == [
        (1001, 3, [("M", "A"), ("M", "B")]),
        (1002, 2, [("M", "D"), ("M", "E")]),
        (1000, 2, [("M", "J"), ("M", "K")]),
        (1003, 1, [("M", "F")]),
    ]


def test_cut_at_ten(spark):
    rows = CASE + [(5, 2000 + i, f"S{i}") for i in range(1, 13)]
    ranking = ranking_of(spark, rows)[1680652800000]
    assert [e.vault_id for e in ranking] == list(range(2001, 2011))


def test_failures_count_rows_and_disks_are_distinct(spark):
    daily = ops.daily_failures(failures(spark, [(2, 1001, "A"), (2, 1001, "A")])).collect()
    assert [(r.failures, len(r.disks)) for r in daily] == [(2, 1)]


def test_peak_keeps_earliest_day_on_ties(spark):
    daily = ops.daily_failures(failures(spark, [(2, 1001, "A"), (3, 1001, "B")]))
    peaks = ops.peak_daily_failures(daily, 3 * DAY_MS).collect()
    assert [(p.day_ts, p.failures, p.disks[0].serial_number) for p in peaks] == [
        (1680393600000, 1, "A")
    ]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(st.integers(1, 9), st.integers(1000, 1030), st.sampled_from("ABCDEFG")),
        min_size=1,
        max_size=60,
    )
)
def test_ranking_laws(spark, rows):
    for ranking in ranking_of(spark, rows).values():
        counts = [e.failures for e in ranking]
        vaults = [e.vault_id for e in ranking]
        assert 1 <= len(ranking) <= 10
        assert len(set(vaults)) == len(vaults)
        assert counts == sorted(counts, reverse=True)


def test_multi_equals_single_sizes(spark, sf01_dir):
    multi = plans.failure_ranking_multi(spark, sf01_dir)
    for name, days in RANKING_OUTPUTS:
        job = {1: plans.failure_ranking_1d, 3: plans.failure_ranking_3d, 23: plans.failure_ranking_23d}[days]
        part = multi.where(multi.output == name).drop("output").collect()
        assert not same_rows(part, job(spark, sf01_dir).collect())


def test_rebuild_from_daily_rankings(spark, data_root):
    base = f"{data_root}/sf0.1"
    daily = plans.daily_failures(spark, base)
    crowded = daily.groupBy("ts").count().where("count > 10").count()
    rebuilt = plans.failure_ranking_from_daily(spark, base)
    if crowded == 0:
        for name, job in (("query2_3days", plans.failure_ranking_3d), ("query2_alldays", plans.failure_ranking_23d)):
            part = rebuilt.where(rebuilt.output == name).drop("output").collect()
            assert not same_rows(part, job(spark, base).collect())
    else:
        assert rebuilt.count() > 0
