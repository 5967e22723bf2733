"""What each filter of a chain removes in every order of the filters.

A filter's removals depend on the filters before it.  The audit reads each document
once and reduces the corpus to counts of *cells*: documents of one part that fail the
same set of filters.  Each cell then runs through all orders at once, as a fold of
higher-order functions over the constant array of orders, and its steps are added up
with those of the other cells of its part.  So the work on orders depends on the
number of parts and filters, not on documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskpulse.session import scratch_dir

_WORD_GAP = r"[\x20\x09-\x0D]+"
#: Rule of each filter by text alone; ``E`` follows for copies of earlier documents.
FILTERS = "ABCDE"


def text_failures(text: Column) -> Column:
    """A bit for each of the filters A to D that a text fails, A the lowest.

    A: under 100 words; B: under 80 % of the words are distinct; C: over 10 % of the
    characters are capitals A to Z; D: holds any of ``#$%&*|``.  A null text is empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _WORD_GAP), "")

    def fails(bit: int, rule: Column) -> Column:
        return F.when(rule, 1 << bit).otherwise(0)

    # As the one element of an array, the words are split once for both rules.
    by_words = F.transform(
        F.array(words), lambda w: fails(0, F.size(w) < 100) + fails(1, 100 * F.size(F.array_distinct(w)).cast("long") < 80 * F.size(w).cast("long"))
    )
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return F.get(by_words, 0) + fails(2, 100 * capitals > 10 * F.length(text).cast("long")) + fails(3, text.rlike("[#$%&*|]"))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (bits of the filters failed) and long counts ``n``, ``good`` and ``toxic``.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic.  A part is
    a lang, null the empty string.  Filter E fails a text that a smaller doc_id has as
    well; rows with the same id don't count as copies of each other, and null ids neither
    have copies nor are any.  Of several labels of a document, one that says so is enough.
    """
    told = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("lang"), F.lit("")).alias("part"),
        text_failures(F.col("text")).alias("failed"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    folder = scratch_dir(docs.sparkSession, "filter-audit")
    rows = _stored(rows, f"{folder}/rows")
    # Only texts with copies are joined.  As a stored table, Spark can split one that many rows share.
    copied = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    rows = rows.join(_stored(copied.select("digest", "first"), f"{folder}/copied"), "digest", "left").join(told, "doc_id", "left")
    copy = F.when(F.col("doc_id") > F.col("first"), 1 << FILTERS.index("E")).otherwise(0)
    return rows.groupBy("part", (F.col("failed") + copy).alias("failed")).agg(
        F.count("*").alias("n"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _steps(order: Column) -> Column:
    """A cell's steps through one order: an array of a struct of counts for each filter."""

    bits = F.create_map(*[F.lit(x) for k, f in enumerate(FILTERS) for x in (f, 1 << k)])

    def step(state: Column, name: Column) -> Column:
        bit = bits[name]
        fails = F.col("failed").bitwiseAND(bit) != 0
        removed = fails & state["alive"]

        def count(which: Column, of: str = "n") -> Column:
            return F.when(which, F.col(of)).otherwise(0).cast("long")

        done = F.struct(
            name.alias("filter"),
            count(state["alive"] & ~fails).alias("kept"),
            count(removed).alias("removed"),
            count(fails & ~state["alive"]).alias("redundant"),
            count(F.col("failed") == bit).alias("unique_fails"),
            count(removed, "good").alias("good_lost"),
            count(removed, "toxic").alias("toxic_lost"),
        )
        return F.struct((state["alive"] & ~fails).alias("alive"), F.concat(state["steps"], F.array(done)).alias("steps"))

    none = F.array().cast("array<struct<filter:string," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")
    start = F.struct(F.lit(True).alias("alive"), none.alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def audit_orders(cells: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """Counts of each part after each step of every order of ``filters``, from :func:`failure_cells`.

    Columns: part, filter_order, step (from 1), the counts of :data:`COUNTS` and
    ``shapley``: what the step's filter removes, summed over all orders.  An empty
    table has no parts and gives no rows.
    """
    orders = F.array(*[F.array(*map(F.lit, order)) for order in permutations(filters)])
    runs = F.transform(orders, lambda order: F.struct(F.array_join(order, "").alias("filter_order"), _steps(order).alias("steps")))
    each = cells.select("part", F.inline(runs)).select("part", "filter_order", F.posexplode("steps").alias("at", "s"))
    summed = each.groupBy("part", "filter_order", (F.col("at") + 1).alias("step"), F.col("s.filter").alias("filter")).agg(
        *[F.sum(f"s.{c}").alias(c) for c in COUNTS]
    )
    # A filter stands in as many rows of a part as there are orders.
    over_orders = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return summed.select("part", "filter_order", "step", *COUNTS, over_orders.alias("shapley"))
