"""Failure ranking: the vaults with the most disk failures on a single day.

The work has three shuffles, each on data that shrinks by orders of magnitude:

1. **Daily failures** per (day, vault): a hash aggregation counting failure
   rows and collecting the distinct failed disks.  Partial aggregation runs
   map-side, so repeated rows and hot vaults are folded before the shuffle.
2. **Worst day** per (window, vault): ``max`` over a struct ordered by
   (failures, earlier day), which keeps that day's count *and* its disks, never a
   window total.  Deterministic on ties, unlike ``max_by``.
3. **Top k** per window: ``row_number`` limited to ``k``.  Spark plans this as a
   ``WindowGroupLimit`` that already cuts each map task's rows to ``k`` per
   window before the exchange, so a window never gathers more than
   ``k x tasks`` candidate rows, however many vaults fail.

Ranking order: failures descending, worst day ascending, vault ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskpulse.functions import day_start_ms, window_start_ms
from diskpulse.schemas import DAY_MS, RANKING_SLOTS

def disk() -> Column:
    """A failed disk: ``(model, serial_number)``."""
    return F.struct(F.col("model"), F.col("serial_number"))


def daily_failures(clean: DataFrame) -> DataFrame:
    """Per vault and UTC day: failure rows (repeats count) and distinct disks.

    Columns ``ts`` (day start, epoch ms), ``vault_id``, ``failures`` and
    ``disks`` (distinct ``(model, serial_number)`` in binary order).
    """
    failed = clean.where(F.col("failure"))
    return failed.groupBy(
        day_start_ms(F.col("event_time")).alias("ts"), F.col("vault_id")
    ).agg(
        F.count(F.lit(1)).alias("failures"),
        F.sort_array(F.collect_set(disk())).alias("disks"),
    )


def _worst_day(daily: DataFrame, window_ts: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``keys``, window and vault: the day with most failures, earliest on
    ties, with that day's count and disks (a ``max`` over an ordered struct)."""
    best = F.max(
        F.struct(
            F.col("failures").alias("failures"),
            (-F.col("ts")).alias("neg_day"),
            F.col("disks").alias("disks"),
        )
    )
    return daily.groupBy(*keys, window_ts.alias("window_ts"), F.col("vault_id")).agg(
        best.alias("peak")
    ).select(
        *keys,
        F.col("window_ts").alias("ts"),
        "vault_id",
        (-F.col("peak.neg_day")).alias("day_ts"),
        F.col("peak.failures").alias("failures"),
        F.col("peak.disks").alias("disks"),
    )


def peak_daily_failures(daily: DataFrame, size_ms: int, origin_ms: int = 0) -> DataFrame:
    """Per window and vault: the vault's worst day, earliest on ties.

    ``daily`` has ``ts`` (day start), ``vault_id``, ``failures``, ``disks``.  A
    day belongs to the window holding its start.
    """
    return _worst_day(daily, window_start_ms(F.col("ts"), size_ms, origin_ms))


def peak_daily_failures_by_output(
    daily: DataFrame, outputs: Sequence[tuple[str, int]]
) -> DataFrame:
    """Worst days at several window sizes (days) in one aggregation, tagged
    with the output name."""
    sizes = F.array(
        *[
            F.struct(F.lit(name).alias("output"), F.lit(days * DAY_MS).alias("size_ms"))
            for name, days in outputs
        ]
    )
    fanned = daily.select("*", F.explode(sizes).alias("o")).select(
        F.col("o.output").alias("output"),
        F.col("o.size_ms").alias("size_ms"),
        "ts",
        "vault_id",
        "failures",
        "disks",
    )
    window_ts = F.col("ts") - F.pmod(F.col("ts"), F.col("size_ms"))
    return _worst_day(fanned, window_ts, keys=["output"])


def whole_period_peaks(daily: DataFrame, first_day_ms: int | None) -> DataFrame:
    """Worst day per vault over one window that starts on ``first_day_ms``."""
    return _worst_day(daily, F.lit(first_day_ms).cast("bigint"))


def top_vaults(
    peaks: DataFrame, k: int = RANKING_SLOTS, by: Sequence[str] = ("ts",)
) -> DataFrame:
    """The first ``k`` vaults per window, with their ``rank`` (from 1)."""
    order = Window.partitionBy(*by).orderBy(
        F.col("failures").desc(), F.col("day_ts").asc(), F.col("vault_id").asc()
    )
    return peaks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranking_records(ranked: DataFrame, by: Sequence[str] = ("ts",)) -> DataFrame:
    """One row per window: ``ranking`` holds the entries in rank order."""
    entries = F.sort_array(
        F.collect_list(F.struct("rank", "vault_id", "failures", "disks"))
    )
    return ranked.groupBy(*by).agg(entries.alias("entries")).select(
        *by,
        F.transform(
            "entries",
            lambda e: F.struct(
                e["vault_id"].alias("vault_id"),
                e["failures"].alias("failures"),
                e["disks"].alias("disks"),
            ),
        ).alias("ranking"),
    )


def ranking_entries(ranking_rows: DataFrame, by: Sequence[str] = ("ts",)) -> DataFrame:
    """Long form: one row per ranking entry, with its ``rank`` from 1."""
    return ranking_rows.select(
        *by, F.posexplode("ranking").alias("pos", "entry")
    ).select(
        *by,
        (F.col("pos") + F.lit(1)).cast("int").alias("rank"),
        F.col("entry.vault_id").alias("vault_id"),
        F.col("entry.failures").alias("failures"),
        F.col("entry.disks").alias("disks"),
    )


def failure_ranking(daily: DataFrame, size_ms: int, origin_ms: int = 0, k: int = RANKING_SLOTS) -> DataFrame:
    """``(ts, ranking)`` per tumbling window of ``size_ms``."""
    return ranking_records(top_vaults(peak_daily_failures(daily, size_ms, origin_ms), k))


def failure_ranking_by_output(
    daily: DataFrame, outputs: Sequence[tuple[str, int]], k: int = RANKING_SLOTS
) -> DataFrame:
    """``(output, ts, ranking)`` at several window sizes from one daily table."""
    peaks = peak_daily_failures_by_output(daily, outputs)
    return ranking_records(top_vaults(peaks, k, by=("output", "ts")), by=("output", "ts"))


def daily_entries_of_rankings(daily_rankings: DataFrame) -> DataFrame:
    """Entries of daily rankings as daily-failure rows (``ts`` is the day)."""
    return ranking_entries(daily_rankings).select("ts", "vault_id", "failures", "disks")
