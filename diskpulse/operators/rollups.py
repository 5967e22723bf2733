"""Dashboard roll-ups of operator metric samples.

Per job and one-hour bucket (aligned to the UTC hour): the worst latency at the
quantile each job is watched at, and the mean records-out rate across
operators.  Both are single hash aggregations with map-side partial results,
so the shuffle carries one row per (bucket, job) and task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The latency quantile watched per job; jobs not listed use the default.
DEFAULT_LATENCY_QUANTILE = "0.999"
LATENCY_QUANTILE_OVERRIDES = {"query1_alldays": "0.99"}
BUCKET = "hour"


def _bucket():
    return F.date_trunc(BUCKET, F.col("sample_time")).alias("bucket_start")


def latency_rollup(
    samples: DataFrame,
    default_quantile: str = DEFAULT_LATENCY_QUANTILE,
    overrides: Mapping[str, str] = LATENCY_QUANTILE_OVERRIDES,
) -> DataFrame:
    """Greatest latency per bucket and job at the job's watched quantile."""
    watched = F.lit(default_quantile)
    for job, quantile in overrides.items():
        watched = F.when(F.col("job_name") == job, F.lit(quantile)).otherwise(watched)
    kept = samples.where(
        (F.col("metric") == "latency")
        & F.col("job_name").isNotNull()
        & (F.col("quantile") == watched)
        & ~F.isnan("value")
    )
    return kept.groupBy(_bucket(), F.col("job_name")).agg(F.max("value").alias("max_latency"))


def throughput_rollup(samples: DataFrame) -> DataFrame:
    """Mean records-out rate per bucket and job; identical samples count once."""
    kept = samples.where(
        (F.col("metric") == "records_out_per_second")
        & F.col("job_name").isNotNull()
        & ~F.isnan("value")
    ).distinct()
    return kept.groupBy(_bucket(), F.col("job_name")).agg(F.avg("value").alias("mean_rate"))
