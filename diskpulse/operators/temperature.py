"""Vault temperature statistics over tumbling event-time windows.

Per vault and window: the number of readings, their mean temperature and the
sample standard deviation (divisor ``count - 1``; NaN for a single reading).

Temperatures are whole degrees, so the statistics are kept as exact integer
moments ``(count, sum t, sum t^2)`` in decimal arithmetic.  Moments add up,
which gives three things at once:

* Spark's partial (map-side) aggregation collapses every task's rows to one
  row per key before the shuffle, so a hot vault costs nothing extra;
* daily moments roll up exactly into 3-day, 23-day or whole-period windows
  without touching the readings again (one scan serves every window size);
* the variance ``(n*s2 - s1^2) / (n*(n-1))`` is computed from an exact
  integer numerator, free of the cancellation a floating-point running sum
  would suffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskpulse.functions import window_start_ms
from diskpulse.schemas import DAY_MS, TEMPERATURE_RESULT_COLUMNS

# The vaults the temperature query watches, both ends included.
WATCHED_VAULTS = (1000, 1020)

_EXACT = "decimal(38,0)"


def watched_vaults(
    clean: DataFrame, low: int = WATCHED_VAULTS[0], high: int = WATCHED_VAULTS[1]
) -> DataFrame:
    """Clean readings of the watched vaults, with their temperature."""
    return clean.where(F.col("vault_id").between(low, high)).select(
        "event_time", "vault_id", "s194_temperature_celsius"
    )


def moment_columns(temperature: Column) -> list[Column]:
    """Aggregate expressions of the exact temperature moments."""
    t = temperature.cast("decimal(10,0)")
    return [
        F.count(F.lit(1)).alias("count"),
        F.sum(t).cast(_EXACT).alias("s1"),
        F.sum(t * t).cast(_EXACT).alias("s2"),
    ]


def merge_moment_columns() -> list[Column]:
    """Aggregate expressions that add moments of disjoint groups."""
    return [
        F.sum("count").cast("bigint").alias("count"),
        F.sum("s1").cast(_EXACT).alias("s1"),
        F.sum("s2").cast(_EXACT).alias("s2"),
    ]


def finish_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn ``(count, s1, s2)`` into count, mean and sample standard deviation."""
    n = F.col("count")
    n_exact = n.cast(_EXACT)
    numerator = n_exact * F.col("s2") - F.col("s1") * F.col("s1")
    variance = numerator.cast("double") / (n.cast("double") * (n - F.lit(1)).cast("double"))
    stddev = F.when(n < 2, F.lit(float("nan"))).otherwise(F.sqrt(variance))
    return moments.select(
        *keys,
        n.alias("count"),
        (F.col("s1").cast("double") / n.cast("double")).alias("mean_s194"),
        stddev.alias("stddev_s194"),
    )


def daily_moments(readings: DataFrame, keys: Sequence[str] = ("vault_id",)) -> DataFrame:
    """Exact temperature moments per UTC day (``day_ts`` epoch ms) and ``keys``.

    ``readings`` needs ``event_time``, ``s194_temperature_celsius`` and the
    key columns.  One partial + final hash aggregation.
    """
    day = window_start_ms(F.unix_millis("event_time"), DAY_MS)
    return readings.groupBy(day.alias("day_ts"), *[F.col(k) for k in keys]).agg(
        *moment_columns(F.col("s194_temperature_celsius"))
    )


def roll_up_moments(
    moments: DataFrame, size_ms: int, origin_ms: int = 0, time_col: str = "day_ts"
) -> DataFrame:
    """Add moments of the days (or windows) that fall in one larger window."""
    start = window_start_ms(F.col(time_col), size_ms, origin_ms)
    return moments.groupBy(start.alias("ts"), F.col("vault_id")).agg(*merge_moment_columns())


def vault_temperature(
    clean: DataFrame,
    size_ms: int,
    origin_ms: int = 0,
    low: int = WATCHED_VAULTS[0],
    high: int = WATCHED_VAULTS[1],
) -> DataFrame:
    """Statistics per vault and tumbling window of ``size_ms`` (epoch-aligned).

    Columns ``ts, vault_id, count, mean_s194, stddev_s194``; ``ts`` is the
    window start in epoch ms.  The vault range filter runs before the shuffle.
    """
    readings = watched_vaults(clean, low, high)
    start = window_start_ms(F.unix_millis("event_time"), size_ms, origin_ms)
    moments = readings.groupBy(start.alias("ts"), F.col("vault_id")).agg(
        *moment_columns(F.col("s194_temperature_celsius"))
    )
    return finish_moments(moments, ["ts", "vault_id"])


def vault_temperature_whole_period(
    clean: DataFrame, first_day_ms: int | None, low: int = WATCHED_VAULTS[0], high: int = WATCHED_VAULTS[1]
) -> DataFrame:
    """Statistics per vault over one window that starts on ``first_day_ms``."""
    moments = watched_vaults(clean, low, high).groupBy("vault_id").agg(*moment_columns(F.col("s194_temperature_celsius")))
    return finish_moments(moments.withColumn("ts", F.lit(first_day_ms).cast("bigint")), ["ts", "vault_id"])


def vault_temperature_outputs(
    clean: DataFrame,
    outputs: Sequence[tuple[str, int]],
    low: int = WATCHED_VAULTS[0],
    high: int = WATCHED_VAULTS[1],
) -> DataFrame:
    """Statistics at several window sizes (in days) from one scan.

    ``outputs`` pairs an output name with a window size in days.  The readings
    are aggregated once per vault and day; every window size is then a small
    roll-up of those daily moments, tagged with its output name.
    """
    daily = daily_moments(watched_vaults(clean, low, high))
    return temperature_from_daily_moments(daily, outputs)


def temperature_from_daily_moments(
    daily: DataFrame, outputs: Sequence[tuple[str, int]], keys: Sequence[str] = ("vault_id",)
) -> DataFrame:
    """Roll daily moments up into each named window size and finish them."""
    sizes = F.array(
        *[
            F.struct(F.lit(name).alias("output"), F.lit(days * DAY_MS).alias("size_ms"))
            for name, days in outputs
        ]
    )
    fanned = daily.select("*", F.explode(sizes).alias("o")).select(
        F.col("o.output").alias("output"),
        (F.col("day_ts") - F.pmod(F.col("day_ts"), F.col("o.size_ms"))).alias("ts"),
        *keys,
        "count",
        "s1",
        "s2",
    )
    rolled = fanned.groupBy("output", "ts", *keys).agg(*merge_moment_columns())
    return finish_moments(rolled, ["output", "ts", *keys])


def pooled_from_daily_statistics(
    daily_stats: DataFrame, outputs: Sequence[tuple[str, int]]
) -> DataFrame:
    """Roll finished daily statistics up into larger windows.

    Works from ``(ts, vault_id, count, mean_s194, stddev_s194)`` rows alone:
    the pooled sum of squares of a group is recovered as
    ``(n - 1) * sd^2 + n * mean^2`` (the NaN deviation of a one-reading day
    contributes zero), so no reading is read again.
    """
    n = F.col("count")
    sd = F.col("stddev_s194")
    within = F.when(n < 2, F.lit(0.0)).otherwise((n - F.lit(1)) * sd * sd)
    sizes = F.array(
        *[
            F.struct(F.lit(name).alias("output"), F.lit(days * DAY_MS).alias("size_ms"))
            for name, days in outputs
        ]
    )
    fanned = daily_stats.select(
        "*", F.explode(sizes).alias("o")
    ).select(
        F.col("o.output").alias("output"),
        (F.col("ts") - F.pmod(F.col("ts"), F.col("o.size_ms"))).alias("ts"),
        "vault_id",
        n.alias("n"),
        (n * F.col("mean_s194")).alias("sum1"),
        (within + n * F.col("mean_s194") * F.col("mean_s194")).alias("sum2"),
    )
    pooled = fanned.groupBy("output", "ts", "vault_id").agg(
        F.sum("n").alias("count"), F.sum("sum1").alias("sum1"), F.sum("sum2").alias("sum2")
    )
    count = F.col("count")
    mean = F.col("sum1") / count
    variance = (F.col("sum2") - F.col("sum1") * mean) / (count - F.lit(1))
    return pooled.select(
        "output",
        "ts",
        "vault_id",
        count.alias("count"),
        mean.alias("mean_s194"),
        F.when(count < 2, F.lit(float("nan")))
        .otherwise(F.sqrt(F.greatest(variance, F.lit(0.0))))
        .alias("stddev_s194"),
    )


def vault_model_temperature(
    clean: DataFrame,
    outputs: Sequence[tuple[str, int]],
    low: int = WATCHED_VAULTS[0],
    high: int = WATCHED_VAULTS[1],
) -> DataFrame:
    """Statistics per watched vault and drive model at several window sizes.

    Tells a hot vault from a hot model: the same moments as the vault
    statistics, keyed by (vault, model), from one scan and one daily
    aggregation.
    """
    watched = clean.where(F.col("vault_id").between(low, high))
    daily = daily_moments(watched, keys=("vault_id", "model"))
    return temperature_from_daily_moments(daily, outputs, keys=("vault_id", "model"))


__all__ = [
    "TEMPERATURE_RESULT_COLUMNS",
    "WATCHED_VAULTS",
    "daily_moments",
    "finish_moments",
    "pooled_from_daily_statistics",
    "roll_up_moments",
    "temperature_from_daily_moments",
    "vault_temperature",
    "vault_temperature_outputs",
    "vault_model_temperature",
    "vault_temperature_whole_period",
    "watched_vaults",
]
