"""Risk of disks to fail within the next days, learnt from readings before past failures.

Failures are rare, so what matters is where the few readings before failures lie in each
attribute.  Their quantiles become thresholds, and a forest learns on which side of
them readings fail.  A threshold that alone tells failures from all else is thus always
among those it can choose.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskpulse.schemas import DAY_MS

DISK = ["model", "serial_number"]
#: Readings that the forest learns from at most: all before failures, and a share of the others.
MOST_READINGS = 2_000_000
#: One disk in so many is kept out of learning.
HELD_OUT = 5
#: Where no failure was seen, the risk is the overall share divided by this before calibration.
LEAST_RISK = 20


@dataclass(frozen=True)
class RiskModel:
    """A fitted forest; without a single failure to learn from there is none."""

    thresholds: dict[str, list[float]]
    share: float
    forest: RandomForestClassificationModel | None


def learning_readings(readings: DataFrame, last_day: int, days: int = 7) -> DataFrame:
    """Readings whose next ``days`` are known, with ``positive``: the disk fails within them.

    ``readings`` has ``day`` and the disk's ``failed_day`` (null if it never failed), both in
    epoch ms.  Readings from the first failure on are left out.
    """
    known = (F.col("day") <= last_day - days * DAY_MS) & (F.col("failed_day").isNull() | (F.col("day") < F.col("failed_day")))
    soon = F.coalesce(F.col("failed_day") <= F.col("day") + days * DAY_MS, F.lit(False))
    return readings.where(known).withColumn("positive", soon)


def held_out() -> Column:
    """Whether a reading's disk is kept out of learning."""
    return F.pmod(F.xxhash64(*DISK), F.lit(HELD_OUT)) == 0


def thin_out(learning: DataFrame, negatives: int) -> DataFrame:
    """All positive readings and a share of the others, with the ``weight`` that makes up for those left out.

    ``negatives`` is the number of the others.
    """
    one_in = max(1, -(-negatives // MOST_READINGS))
    kept = F.col("positive") | (F.pmod(F.xxhash64(*DISK, "day", F.lit("thin out")), F.lit(one_in)) == 0)
    return learning.where(kept).withColumn("weight", F.when(F.col("positive"), 1.0).otherwise(float(one_in)))


def _features(thresholds: dict[str, list[float]]) -> Column:
    """For each attribute, whether it is missing, and whether it reaches and exceeds each threshold."""
    marks = []
    for name, values in thresholds.items():
        marks.append(F.col(name).isNull())
        marks += [side for value in values for side in (F.col(name) >= value, F.col(name) > value)]
    # Named as yes-or-no features, they are split exactly instead of by sampled bins.
    attributes = {"binary": [{"idx": i, "name": f"f{i}"} for i in range(len(marks))]}
    vector = array_to_vector(F.array(*[F.coalesce(m, F.lit(False)).cast("double") for m in marks]))
    return vector.alias("features", metadata={"ml_attr": {"attrs": attributes, "num_attrs": len(marks)}})


def fit(learning: DataFrame, attributes: Sequence[str], share: float) -> RiskModel:
    """Learn from thinned out readings; ``share`` is the share of positives before thinning."""
    positive = learning.where("positive")
    spread = positive.agg(
        *[F.array_distinct(F.concat(F.array(F.min(a)), F.percentile_approx(a, [0.25, 0.5, 0.75]), F.array(F.max(a)))).alias(a) for a in attributes]
    ).first()
    thresholds = {a: [v for v in spread[a] or [] if v is not None] for a in attributes}
    if positive.isEmpty():
        return RiskModel(thresholds, share, None)
    rows = learning.select(F.col("positive").cast("double").alias("label"), "weight", _features(thresholds))
    forest = RandomForestClassifier(numTrees=10, maxDepth=4, featureSubsetStrategy="all", weightCol="weight", seed=7)
    return RiskModel(thresholds, share, forest.fit(rows))


def with_risk(readings: DataFrame, model: RiskModel) -> DataFrame:
    """``readings`` with ``risk``, on the scale of the readings that the model learnt from."""
    if model.forest is None:
        return readings.withColumn("risk", F.lit(0.0))
    scored = model.forest.transform(readings.select("*", _features(model.thresholds)))
    return scored.withColumn("risk", vector_to_array("probability")[1]).select(*readings.columns, "risk")


def calibrated(scored: DataFrame, share: float) -> DataFrame:
    """``scored`` with odds multiplied by one factor, so that the mean ``risk`` is ``share``.

    The order of disks stays.  Risks are counted in 10,000 steps to find the factor.
    """
    if not 0 < share < 1:
        return scored
    least = share / LEAST_RISK
    risk = least + F.col("risk") * (1 - 2 * least)
    steps = scored.groupBy(F.round(risk, 4).alias("step")).agg(F.count("*").alias("n"), F.avg(risk).alias("risk")).toPandas()
    if not len(steps):
        return scored
    odds, weights = (steps.risk / (1 - steps.risk)).to_numpy(), steps.n.to_numpy()
    low, high = -40.0, 40.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        moved = odds * np.exp(middle)
        low, high = (middle, high) if np.average(moved / (1 + moved), weights=weights) < share else (low, middle)
    moved = risk / (1 - risk) * float(np.exp(low))
    return scored.withColumn("risk", moved / (1 + moved))
