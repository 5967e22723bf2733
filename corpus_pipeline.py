"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, base_dir)`` and
returns a DataFrame; :func:`run` writes it as Parquet and reads it again as the next
one's documents.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diskpulse.llm import quality_classifier, queries
from diskpulse.llm.decontamination import find_benchmark_items
from diskpulse.llm.near_duplicates import near_duplicates
from diskpulse.llm.source_mix import cyclic_weights, repeats
from diskpulse.llm.token_files import read_token_files, write_token_files
from diskpulse.session import scratch_dir
from diskpulse.sources.tables import read_table


#: Columns that the stages work on; all others pass through them.
USED = ("doc_id", "text", "source")


def set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with the columns that no stage uses under names of their own, and how to get all back.

    So no column of a stage can clash with one of the documents.
    """
    names = {c: c if c in USED else f"document column {i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(f"`{new}`").alias(old) for old, new in names.items()]


def drop_poor_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs, columns = set_aside(docs)
    scored = quality_classifier.with_score(docs, queries.quality_model(docs, base_dir))
    return scored.where(F.col("score") >= queries.LEAST_QUALITY).select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id.

    Rows count one by one, also where ids repeat or are missing.  Of texts without
    words, only those with the same id are copies.
    """
    docs, columns = set_aside(docs)
    path = scratch_dir(spark, "numbered") + "/rows"
    numbered = docs.withColumn("row_number", F.monotonically_increasing_id())
    # Written once, so that every later read finds the same numbers.
    numbered.write.parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)

    found = near_duplicates(numbered.select(F.col("row_number").alias("doc_id"), "text"))
    # Sorted, since a broadcast of all rows would pass through Spark's driver.
    ids = numbered.select("row_number", "doc_id").hint("merge")
    found = found.withColumnRenamed("doc_id", "row_number").join(ids, "row_number")
    by_id = F.expr("n_shingles = 0 and doc_id is not null")
    groups = found.groupBy(by_id.alias("by_id"), F.when(by_id, F.col("doc_id")).otherwise(F.col("component_id")).alias("copies"))
    first = F.min_by("row_number", F.struct(F.col("doc_id").isNull(), "doc_id", "row_number"))
    return numbered.join(groups.agg(first.alias("row_number")).hint("merge"), "row_number", "left_semi").select(columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    docs, columns = set_aside(docs)
    found = find_benchmark_items(docs, read_table(spark, base_dir, "benchmark"))
    return found.where(F.size("benchmark_items") == 0).select(columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    docs, columns = set_aside(docs)
    mixed = repeats(docs, cyclic_weights(docs)).where("repeats > 0")
    return mixed.withColumn("round", F.explode(F.expr("sequence(1, repeats)"))).select(columns)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the documents to token files; returns each one's place in them."""
    path = scratch_dir(spark, "token-files") + "/ids"
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER), queries.END_ID)
    return read_token_files(spark, path)


STAGES = [
    ("quality", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        done = stage(spark, docs, base_dir)
        done.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(done.schema).parquet(f"{folder}/{number}")
    return docs
