"""Jobs that apply the corpus operators to the tables of a folder.

Each job is a function of ``(spark, base_dir)``, where ``base_dir`` holds the tables
as ``<name>.parquet``, and returns one row for each row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diskpulse.llm import quality_classifier, url_filter, whitening
from diskpulse.llm.compression_bands import compression_bands
from diskpulse.llm.decontamination import find_benchmark_items
from diskpulse.llm.filter_audit import audit_orders, failure_cells
from diskpulse.llm.near_duplicates import near_duplicates
from diskpulse.llm.site_lines import clean_pages
from diskpulse.llm.source_mix import cyclic_weights, repeats, word_count
from diskpulse.llm.token_counts import prefix_tokens, tokens_upto
from diskpulse.llm.token_files import read_token_files, write_token_files
from diskpulse.llm.url_filter import Rule
from diskpulse.session import scratch_dir
from diskpulse.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: Components of an embedding that are kept.
COMPONENTS = 32
#: Tokens that fit the context of a small model.
CONTEXT_TOKENS = 512
#: Score from which on a document passes as good.
LEAST_QUALITY = 0.3
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def quality_model(docs: DataFrame, base_dir: str) -> quality_classifier.AttentionModel:
    """The quality classifier, fitted on labelled ``docs`` outside fold 0 of 5."""
    labels = read_table(docs.sparkSession, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.train(docs, labels.where(_fold(5) != 0))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out to measure it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.with_score(docs, quality_model(docs, base_dir))
    predicted = (F.col("score") >= LEAST_QUALITY).cast("int")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"))


def document_compression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by plain counts and by how well it compresses."""
    return compression_bands(read_table(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document to token files and read back where it lies in them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = scratch_dir(spark, "token-files") + "/ids"
    write_token_files(read_table(spark, base_dir, "documents"), path, os.path.join(folder, TOKENIZER), END_ID)
    return read_token_files(spark, path)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document, and tell which must be cut to fit a small context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = prefix_tokens(read_table(spark, base_dir, "documents"), os.path.join(folder, TOKENIZER))
    counted = counted.withColumn("n_tokens", tokens_upto(F.col("prefix_tokens"), F.size("prefix_tokens")))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page's URL by rules, and where none fits by a model of the URLs they decide."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    ruled = url_filter.apply_rules(pages, URL_RULES).select("host", "path", F.col("rule_verdict").alias("verdict"))
    return url_filter.judge_urls(pages, URL_RULES, url_filter.train(ruled))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all sources at weights 1, 2, 3, repeating, none more than three times over."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    mixed = repeats(docs, cyclic_weights(docs)).withColumn("size", word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents whose word shingles agree by 85 %, and keep the first of each group."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), 85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the benchmark items that each document holds; documents without any are kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "benchmark_items").withColumn("kept", F.size("benchmark_items") == 0)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove in each order, by language, and the labelled documents they cost."""
    return audit_orders(failure_cells(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")))


def page_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text of every page without the lines that its site repeats."""
    return clean_pages(read_table(spark, base_dir, "pages"))


def embedding_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading components of every embedding, each of variance one, with how well they were fitted.

    Entries are taken in steps of 1/64.  ``deviation`` is a vector's squared distance
    from the mean, times n squared; null if it exceeds 64 bits.
    """
    usable = whitening.usable_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    steps = F.transform("vector", lambda x: (F.floor(64 * x) + 1_000_000).cast("double"))
    vectors = usable.select("id", steps.alias("vector"))
    model = whitening.fit(vectors, COMPONENTS)
    done = whitening.whiten(vectors, model)
    error = whitening.identity_error(done, len(model.variances))

    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    off = F.zip_with("vector", sums, lambda x, s: model.n * x.cast("long") - s)
    squares = F.transform(off, lambda x: F.try_multiply(x, x))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (
        done.select("id", F.aggregate(squares, F.lit(0).cast("long"), F.try_add).alias("deviation"), "whitened")
        .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            F.col("id").alias("vec_id"),
            (F.col("at") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "at").alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
