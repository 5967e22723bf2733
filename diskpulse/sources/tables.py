"""The telemetry tables as Parquet data sets under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "smart_readings"
DISK_MESSAGES = "disk_messages"
CLEAN_MESSAGES = "clean_messages"
REPORT_MESSAGES = "report_messages"
METRIC_SAMPLES = "metric_samples"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back: its rows are fixed then, and Spark knows its size."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw readings: 32 text columns in file order."""
    return read_table(spark, base_dir, READINGS)


def read_disk_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw reading topic: ``msg_id``, ``msg_time``, ``value`` (JSON array)."""
    return read_table(spark, base_dir, DISK_MESSAGES)


def read_clean_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pre-cleaned event topic: ``msg_id``, ``msg_time``, ``value`` (JSON object)."""
    return read_table(spark, base_dir, CLEAN_MESSAGES)


def read_report_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result topics: ``msg_id``, ``topic``, ``msg_time``, ``value``."""
    return read_table(spark, base_dir, REPORT_MESSAGES)


def read_metric_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operator metric samples scraped while the streaming jobs ran."""
    return read_table(spark, base_dir, METRIC_SAMPLES)
