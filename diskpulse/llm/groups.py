"""Connected groups of linked ids, and runs of equal keys in sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskpulse.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``root``, the smallest id reachable, of each linked id but the roots.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and links
    of an id to itself don't matter.  Each round hangs the neighbours of every id
    on the smallest of them, first the larger ones, then the smaller ones, until
    only stars are left; a chain of n ids takes about log n rounds.  An id with
    very many links is only ever counted and joined, never gathered.  Joins sort both
    sides, so that no table of links passes through Spark's driver.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
    edges = edges.where("id <> root").distinct().checkpoint()
    while not _stars(edges):
        both = edges.union(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("least"))
        least = least.select("id", F.least("id", "least").alias("least"))
        larger = both.join(least.hint("merge"), "id").where("root > id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least.hint("merge"), "id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        edges = smaller.where("id <> root").union(least.withColumnRenamed("least", "root")).distinct().checkpoint()
    return edges


def _stars(edges: DataFrame) -> bool:
    """Whether every id has one root and no root has a root."""
    roots = edges.select(F.col("root").alias("id")).distinct()
    rows = edges.select("id").union(roots)
    return rows.groupBy("id").count().where("count > 1").isEmpty()


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[pa.RecordBatch]]:
    """The rows of one key after another, from batches sorted by their first ``keys`` integer columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)])
        cuts = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            key = columns[:, start].tolist()
            if held and key != last:
                yield held
                held = []
            last = key
            held.append(batch.slice(start, stop - start))
    if held:
        yield held
