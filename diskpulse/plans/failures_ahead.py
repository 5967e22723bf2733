"""What S.M.A.R.T. attributes tell about failures to come."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskpulse.functions import day_start_ms
from diskpulse.operators import precursors, risk
from diskpulse.operators.cleaning import checked_fields, clean_events
from diskpulse.plans.cleaning import clean_failures_of, clean_rules_sql
from diskpulse.schemas import ATTRIBUTES, DAY_MS
from diskpulse.session import scratch_dir, use_utc
from diskpulse.sources.tables import read_readings, store

_log = logging.getLogger(__name__)

# Cleaning types the temperature, so the attributes travel as copies of the text.
_TEXT = [f"{a}_text" for a in ATTRIBUTES]
_WITH_TEXT_SQL = "(SELECT *, " + ", ".join(f"{a} AS {t}" for a, t in zip(ATTRIBUTES, _TEXT)) + " FROM smart_readings) AS raw"

FAILURE_PRECURSORS_SQL = rf"""
WITH clean AS (
  SELECT *, epoch_ms(event_time) // {DAY_MS} AS day, row_number() OVER () AS id
  FROM ({clean_rules_sql(_WITH_TEXT_SQL, keep="".join(f"{t}, " for t in _TEXT))}) AS c
),
failures AS (SELECT model, serial_number, min(day) AS failed_day FROM clean WHERE failure GROUP BY ALL),
marked AS (
  SELECT c.*, coalesce(day > failed_day - 7, false) AS failing
  FROM clean c LEFT JOIN failures f USING (model, serial_number) WHERE failed_day IS NULL OR day <= failed_day
),
readings AS (
  SELECT model, failing, attribute[:-6] AS attribute, TRY_CAST(text AS DOUBLE) AS value
  FROM (UNPIVOT (SELECT model, failing, {", ".join(_TEXT)} FROM marked) ON {", ".join(_TEXT)} INTO NAME attribute VALUE text) AS u
  WHERE regexp_matches(text, '\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z')
),
counts AS (
  SELECT model, attribute, value, count(*) FILTER (WHERE failing) AS failing, count(*) FILTER (WHERE NOT failing) AS other
  FROM readings GROUP BY ALL
)
SELECT f.model, f.attribute,
       (SELECT sum(failing) FROM counts c WHERE c.model = f.model AND c.attribute = f.attribute)::BIGINT AS failing_readings,
       (sum(f.failing * o.other) / any_value(f.total))::BIGINT AS other_readings,
       sum(f.failing * o.other * CASE WHEN f.value > o.value THEN 1.0::DOUBLE WHEN f.value = o.value THEN 0.5 ELSE 0 END)
         / sum(f.failing * o.other) AS separation
FROM (SELECT *, sum(failing) OVER (PARTITION BY model, attribute) AS total FROM counts WHERE failing > 0) AS f
JOIN (SELECT * FROM counts WHERE other > 0) AS o ON o.model = f.model AND o.attribute = f.attribute
GROUP BY f.model, f.attribute
"""


def attribute_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events with all S.M.A.R.T. attributes as text, each under its name and ``_text``."""
    use_utc(spark)
    raw = read_readings(spark, base_dir)
    raw = raw.withColumns(dict(zip(_TEXT, map(raw.__getitem__, ATTRIBUTES), strict=True)))
    return clean_events(checked_fields(raw, keep=_TEXT), keep=_TEXT)


def failure_precursors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each attribute tells readings of the week before a failure from others, by drive model."""
    folder = scratch_dir(spark, "precursors")
    clean = attribute_readings(spark, base_dir)
    failures = store(precursors.first_failures(clean_failures_of(spark, base_dir)), f"{folder}/failures")
    marked = precursors.mark_failing(clean, failures)
    named = marked.select("model", "failing", *[marked[t].alias(a) for a, t in zip(ATTRIBUTES, _TEXT, strict=True)])
    return precursors.separations(precursors.value_counts(named, ATTRIBUTES), ["model", "attribute"], folder)


def disk_failure_risk(spark: SparkSession, base_dir: str, skill_path: str | None = None) -> DataFrame:
    """Each working disk's risk to fail in the seven days after its latest reading.

    The model's skill is measured on disks kept out of learning and stored as a table of
    one row in ``skill_path`` (a new folder below the checkpoint folder if not given) and
    logged: ``separation`` is the share of pairs in which a reading before a failure got
    a higher risk than another.
    """
    folder = scratch_dir(spark, "failure-risk")
    clean = attribute_readings(spark, base_dir)
    failures = store(precursors.first_failures(clean_failures_of(spark, base_dir)), f"{folder}/failures")
    # Attributes stay text until it is known which readings are needed: reading 27 numbers takes the most time.
    texts = [F.col(t).alias(a) for a, t in zip(ATTRIBUTES, _TEXT, strict=True)]
    readings = clean.select(*risk.DISK, day_start_ms(F.col("event_time")).alias("day"), "event_time", *texts)
    numbers = {a: precursors.finite_number(F.col(a)) for a in ATTRIBUTES}

    last_day = readings.agg(F.max("day")).first()[0]
    learning = risk.learning_readings(readings.join(failures, risk.DISK, "left"), last_day or 0)
    counts = learning.agg(F.count("*").alias("n"), F.count_if("positive").alias("positive")).first()
    share = counts.positive / max(counts.n, 1)
    learning = store(risk.thin_out(learning, counts.n - counts.positive).withColumns(numbers), f"{folder}/learning")
    model = risk.fit(learning.where(~risk.held_out()), ATTRIBUTES, share)

    tested = risk.with_risk(learning.where(risk.held_out()), model).groupBy(F.lit("risk").alias("score"), F.col("risk").alias("value"))
    weight = F.col("weight").cast("long")
    tested = tested.agg(F.count_if("positive").alias("failing"), F.sum(F.when(F.col("positive"), 0).otherwise(weight)).alias("other"))
    skill_path = skill_path or f"{folder}/skill"
    skill = store(precursors.separations(tested, ["score"], f"{folder}/tested").drop("score"), skill_path).first()
    _log.info("risk of held-out disks: %s", skill.asDict() if skill else "no failures to measure")

    latest = readings.groupBy(*risk.DISK).agg(F.max(F.struct("event_time", "day", *ATTRIBUTES)).alias("latest"))
    working = latest.join(failures, risk.DISK, "left_anti").select(*risk.DISK, "latest.*").withColumns(numbers)
    scored = store(risk.with_risk(working, model).select(*risk.DISK, F.col("day").alias("day_ts"), "risk"), f"{folder}/scored")
    return risk.calibrated(scored, share)
