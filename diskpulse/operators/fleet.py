"""Fleet-level health measures built from the clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskpulse.functions import day_start_ms
from diskpulse.operators.temperature import daily_moments, finish_moments


def daily_failure_rate(clean: DataFrame) -> DataFrame:
    """Per vault and UTC day: reporting disks, failure rows and failures per
    1000 reporting disks.

    Reporting disks are the distinct models and serial numbers with a clean
    reading that day; raw failure counts alone favour large vaults, the rate does not.
    Spark plans the distinct count as an aggregation keyed by (day, vault,
    disk) first, so a large vault spreads over many tasks.
    """
    day = day_start_ms(F.col("event_time")).alias("ts")
    per_vault = clean.groupBy(day, F.col("vault_id")).agg(
        F.count_distinct("model", "serial_number").alias("disks_reporting"),
        F.count_if(F.col("failure")).alias("failures"),
    )
    return per_vault.select(
        "ts",
        "vault_id",
        "disks_reporting",
        "failures",
        (F.col("failures") * F.lit(1000.0) / F.col("disks_reporting")).alias("failures_per_1000"),
    )


#: Hours in a year of operation, and the most that a disk can credibly report.
YEAR_HOURS = 8760
MOST_HOURS = 1_000_000


def drive_life_table(clean: DataFrame) -> DataFrame:
    """Per drive model and year of age: disk-days, failures, annual failure rate and survival.

    ``clean`` holds clean events with ``s9_power_on_hours`` as text.  A disk counts on
    each day it reports, up to its first failure.  Its age comes from the day's
    greatest power-on hours; unreadable hours give a null age, which has no survival.
    Readings fold to one row a disk and day before anything is sorted.
    """
    hours = F.when(F.col("s9_power_on_hours").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("s9_power_on_hours").try_cast("decimal(38,20)"))
    day = day_start_ms(F.col("event_time")).alias("day")
    days = clean.groupBy("model", "serial_number", day).agg(
        F.max(F.when(hours <= MOST_HOURS, hours)).alias("hours"), F.bool_or("failure").alias("failed")
    )
    first_failure = F.min(F.when(F.col("failed"), F.col("day"))).over(Window.partitionBy("model", "serial_number"))
    alive = days.withColumn("last", first_failure).where("last is null or day <= last")
    by_age = alive.groupBy("model", F.floor(F.col("hours") / YEAR_HOURS).cast("int").alias("age_years")).agg(
        F.count("*").alias("disk_days"), F.count_if("failed").alias("failures")
    )
    rated = by_age.withColumn("annual_rate", F.lit(365.0) * F.col("failures") / F.col("disk_days"))
    known = F.col("age_years").isNotNull()
    # One row a year of age: a model has at most some hundred.
    risk = F.sum(F.when(known, F.col("annual_rate"))).over(Window.partitionBy("model").orderBy("age_years"))
    return rated.withColumn("survival", F.when(known, F.exp(-risk)))


def temperature_outliers(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` sample standard deviations away from
    their vault's mean temperature of that UTC day.

    The daily statistics come from the exact moments of
    :mod:`diskpulse.operators.temperature` (one row per vault and day) and are
    joined back to the readings on (day, vault).  Spark chooses the join: the
    statistics side is small, so adaptive execution broadcasts it when its
    measured size allows, and splits a hot vault's partition otherwise.
    Vault-days with fewer than two readings or no spread have no outliers.
    """
    stats = finish_moments(daily_moments(clean), ["day_ts", "vault_id"]).where(
        (F.col("count") >= 2) & (F.col("stddev_s194") > 0)
    )
    readings = clean.select(
        day_start_ms(F.col("event_time")).alias("day_ts"),
        "vault_id",
        "serial_number",
        "model",
        "s194_temperature_celsius",
    )
    joined = readings.join(stats, ["day_ts", "vault_id"])
    deviation = F.abs(F.col("s194_temperature_celsius") - F.col("mean_s194"))
    return joined.where(deviation > F.lit(threshold) * F.col("stddev_s194")).select(
        F.col("day_ts").alias("ts"),
        "vault_id",
        "serial_number",
        "model",
        "s194_temperature_celsius",
        "mean_s194",
        "stddev_s194",
    )
