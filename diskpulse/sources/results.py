"""Result sets written per output name, and topics written as folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_by_output(df: DataFrame, folder: str, column: str = "output") -> None:
    """One Parquet result set per output name (``<folder>/output=<name>``).

    ``folder`` must be new: results of different runs are never mixed, and
    nothing already there is deleted.
    """
    df.write.mode("errorifexists").partitionBy(column).parquet(folder)


def read_by_output(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The result sets of a folder written by :func:`write_by_output`, with
    the output name back as a column (listed first, as ``schema`` orders it)."""
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def write_topic(messages: DataFrame, folder: str) -> None:
    """Append messages to a topic folder.

    No shuffle: each input split is written in its own order, so a topic
    folder keeps the arrival order of the messages it was made from, per file,
    as a Kafka partition would.  Zstd files take less room than Spark's default.
    """
    messages.write.mode("append").parquet(folder, compression="zstd")
