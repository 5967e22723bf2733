"""How readings shortly before a failure differ from all others.

A disk's readings on the day of its first failure and the days before are *failing*
readings; those after that day are left out.  An attribute's *separation* is the share
of all pairs of a failing and another reading in which the failing one has the greater
value, equal values counting half: 0.5 tells nothing, 0 and 1 tell all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskpulse.functions import day_start_ms, is_decimal_number
from diskpulse.schemas import DAY_MS
from diskpulse.sources.tables import store

DISK = ["model", "serial_number"]


def finite_number(text: Column) -> Column:
    """The number that a text holds; null for anything but a finite decimal number."""
    number = F.when(is_decimal_number(text), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def first_failures(clean: DataFrame) -> DataFrame:
    """Day of the first failure of each disk that has failed, in epoch ms."""
    return clean.where("failure").groupBy(*DISK).agg(F.min(day_start_ms(F.col("event_time"))).alias("failed_day"))


def mark_failing(clean: DataFrame, failures: DataFrame, days: int = 7) -> DataFrame:
    """``clean`` readings up to their disk's first failure day, ``failing`` on that day and the ``days`` - 1 before.

    ``failures`` comes from :func:`first_failures`; as a stored table Spark sends it to all
    tasks if it is small, so that readings stay where they are.
    """
    day = day_start_ms(F.col("event_time"))
    marked = clean.join(failures, DISK, "left").where(F.col("failed_day").isNull() | (day <= F.col("failed_day")))
    failing = F.coalesce(day > F.col("failed_day") - days * DAY_MS, F.lit(False))
    return marked.withColumn("failing", failing).drop("failed_day")


def value_counts(readings: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Failing and other readings for each value of each model's attributes.

    ``readings`` has ``model``, ``failing`` and the attributes as text.
    """
    each = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("text")) for a in attributes]
    # One number at a time, after all attributes have become rows: Java compiles that, but not 27 in one step.
    values = readings.select("model", "failing", F.inline(F.array(*each))).where(is_decimal_number(F.col("text")))
    values = values.withColumn("value", F.col("text").try_cast("double")).where(F.abs("value") < float("inf"))
    # Minus zero would be a value of its own.
    return values.groupBy("model", "attribute", (F.col("value") + F.lit(0.0)).alias("value")).agg(
        F.count_if("failing").alias("failing"), F.count_if(~F.col("failing")).alias("other")
    )


def separations(counts: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Separation of each of ``keys`` for which there are failing and other readings.

    ``counts`` has ``keys``, ``value``, ``failing`` and ``other``.  One key can have very many
    values, so they are ordered in parts over many tasks: each part needs only the sum
    of those before it.  The parts are stored in the new ``folder``.
    """
    parted = counts.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id())
    parted = store(parted, f"{folder}/values")
    parts = parted.groupBy(*keys, "part").agg(F.sum("other").alias("own"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    lower = Window.partitionBy(*keys, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = parted.withColumn("below", F.coalesce(F.sum("other").over(lower), F.lit(0))).join(parts, [*keys, "part"])
    # Twice the pairs won, as whole numbers.
    won = F.col("failing").cast("decimal(19,0)") * (2 * (F.col("before") + F.col("below")) + F.col("other")).cast("decimal(19,0)")
    summed = ranked.groupBy(*keys).agg(
        F.sum("failing").alias("failing_readings"), F.sum("other").alias("other_readings"), F.sum(won).alias("won")
    )
    pairs = 2.0 * F.col("failing_readings") * F.col("other_readings")
    summed = summed.where("failing_readings > 0 and other_readings > 0")
    return summed.select(*keys, "failing_readings", "other_readings", (F.col("won").cast("double") / pairs).alias("separation"))
