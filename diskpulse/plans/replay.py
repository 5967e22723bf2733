"""Readings replay as a stream: headed CSV files landing in a folder are
published as raw JSON-array messages, one per row with a well-formed date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diskpulse.operators.publishing import replayed_values
from diskpulse.session import use_utc
from diskpulse.sources.csv_files import read_text_csv_stream
from diskpulse.sources.topics import MESSAGE_SCHEMA
from diskpulse.streaming import pipelines


def replay_folder(
    spark: SparkSession,
    csv_folder: str,
    raw_topic: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Replay every CSV file in ``csv_folder`` (and new ones as they land) to
    the raw topic folder; returns the topic's messages (``value``).

    Restarting with the same checkpoint resumes after the last committed file.
    """
    use_utc(spark)
    readings = read_text_csv_stream(spark, csv_folder, max_files_per_trigger=max_files_per_trigger)
    query = pipelines.start_replay(readings, raw_topic, checkpoint_dir, available_now)
    if available_now:
        query.awaitTermination()
    return replayed_values(spark.read.schema(MESSAGE_SCHEMA).parquet(raw_topic))
