"""Message topics as streams: Kafka in production, Parquet folders in tests.

A topic row has ``msg_id``, ``msg_time`` (append time; arrival order is
``msg_time`` then ``msg_id``) and the ``value`` text; result topics add
``topic``.  A folder written by a Spark file sink is read through its sink log,
so a downstream stream sees each committed message exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("msg_time", TimestampType()),
        StructField("value", StringType()),
    ]
)
REPORT_MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("topic", StringType()),
        StructField("msg_time", TimestampType()),
        StructField("value", StringType()),
    ]
)


#: A message's place in its topic: append time, then id.
Arrival = tuple[datetime, int]
#: Room for the runs of one batch in the numbers of :func:`follow_in_order`.
_RUN_BITS = 20


def read_folder_topic(
    spark: SparkSession,
    folder: str,
    schema: StructType = MESSAGE_SCHEMA,
    max_files_per_trigger: int | None = 200,
) -> DataFrame:
    """A Parquet topic as a message stream, from the earliest file.

    A backlog is read in batches of ``max_files_per_trigger`` files in the order in which
    they landed.  Jobs that need the order of messages use :func:`follow_in_order`.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def file_or_folder(path: str) -> str:
    """A pattern that only ``path`` matches.

    Streams take a plain path for a folder, but look up what a pattern matches, so that
    a topic can also be a single file.
    """
    return f"{path[:-1]}[{path[-1]}]"


@dataclass(frozen=True)
class FolderTopic:
    """A topic kept as Parquet files: ``msg_id``, ``msg_time``, ``value``.

    Jobs work on runs of about ``files_per_run`` files.
    """

    path: str
    files_per_run: int = 200


def message_runs(files: Iterable[tuple[str, Arrival, Arrival]], files_per_run: int) -> Iterator[list[str]]:
    """Deal files, each with its first and last message, into runs in message order.

    A run ends after ``files_per_run`` files, or later: never between two files whose
    messages overlap.  So every message of a run comes before all those of the next.
    """
    run: list[str] = []
    last: Arrival | None = None
    for path, begin, end in sorted(files, key=lambda f: f[1:]):
        if len(run) >= files_per_run and last is not None and begin > last:
            yield run
            run = []
        run.append(path)
        last = end if last is None else max(last, end)
    if run:
        yield run


def follow_in_order(
    spark: SparkSession,
    topic: FolderTopic,
    process: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Give ``process`` the messages of a topic run by run, in their order; returns the running query.

    Files may land in any order and size.  Each batch takes all that have landed since the
    last one, looks up the first and last message of each and deals them into runs.  The
    second argument numbers the runs, rising.  After a failure the batch starts over with
    the same runs and numbers, so ``process`` can tell what it has done already.
    """
    places = read_folder_topic(spark, topic.path, max_files_per_trigger=None)
    places = places.select(F.struct("msg_time", "msg_id").alias("place"), F.col("_metadata.file_path").alias("file"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # One row a file; Spark's driver keeps the list of files anyway.
        files = batch.groupBy("file").agg(F.min("place").alias("first"), F.max("place").alias("last")).collect()
        runs = message_runs(((unquote(f.file), tuple(f.first), tuple(f.last)) for f in files), topic.files_per_run)
        for number, run in enumerate(runs):
            messages = batch.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(*run)
            process(messages, (batch_id << _RUN_BITS) + number)

    writer = places.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """A Kafka topic from the earliest offset, as ``msg_id``/``msg_time``/``value``.

    ``msg_id`` orders messages of one partition; the Kafka connector package
    must be on the cluster's class path.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
    )


def write_kafka_messages(df: DataFrame, bootstrap_servers: str, checkpoint_dir: str, topic: str | None = None):
    """Publish ``value`` (and ``topic`` when no fixed topic is given) to Kafka."""
    writer = (
        df.selectExpr(*(["topic"] if topic is None else []), "CAST(value AS STRING) AS value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint_dir)
    )
    if topic is not None:
        writer = writer.option("topic", topic)
    return writer.start()


def kafka_forwarder(bootstrap_servers: str):
    """A batch writer of ``(topic, value)`` messages to Kafka, for
    :class:`diskpulse.streaming.windowed.WindowedStream` ``forward``."""

    def forward(messages: DataFrame) -> None:
        (
            messages.selectExpr("topic", "CAST(value AS STRING) AS value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .save()
        )

    return forward
