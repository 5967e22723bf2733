"""Whitening of embeddings: uncorrelated components of variance one.

Embeddings of a corpus lie in a narrow cone, which makes all of them look alike.  The
leading principal components, each divided by its spread, tell them apart.

Two passes over the vectors fit the model: one finds the mean, the other the covariance
around it.  Tasks send one matrix each, whatever they read.  The driver works on the
covariance alone, whose size is the dimension squared, and the model goes to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskpulse.llm.symmetric_eigen import leading_eigen

#: Components whose variance is below this share of the first one's are rounding errors.
LEAST_VARIANCE = 1e-11
#: Values that are multiplied at once.
BLOCK_VALUES = 1 << 20


@dataclass(frozen=True)
class Whitening:
    """A fitted model: ``directions`` has one column a component, already divided by its spread."""

    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    directions: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of all variance."""
        return self.variances / self.total_variance if len(self.variances) else self.variances


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (array<double>) of the rows whose vectors hold finite numbers alone.

    Null vectors and ones with null or non-finite entries are left out, and so are vectors
    of another length than most (the longest of several lengths as frequent).  Repeated
    rows and null ids stay.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(id_column).alias("id"), vector.alias("vector")).where(vector.isNotNull() & finite)
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (length.size if length else 0))


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with their vectors as a matrix, in blocks of bounded size."""
    for batch in batches:
        lists = batch.column(column)
        width = len(lists[0]) if batch.num_rows else 0
        step = max(1, BLOCK_VALUES // max(width, 1))
        for start in range(0, batch.num_rows, step):
            rows = batch.slice(start, step)
            yield rows, rows.column(column).flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, width)


def moments(vectors: DataFrame, centre: np.ndarray | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """Number and sums of the vectors less ``centre`` and, if there is one, sums of products."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0.0, 0.0
        for _, values in _blocks(batches, "vector"):
            values = values if centre is None else values - centre
            n += len(values)
            sums = sums + values.sum(axis=0)
            products = products if centre is None else products + values.T @ values
        if n:
            table = [np.append(sums, n), *([] if centre is None else products)]
            yield pa.record_batch([pa.array(range(-1, len(table) - 1), pa.int32()), pa.array(table, pa.list_(pa.float64()))], names=["row", "cells"])

    parts = vectors.select("vector").mapInArrow(add_up, "row int, cells array<double>")
    cells = parts.select("row", F.posexplode("cells").alias("at", "cell")).groupBy("row", "at").agg(F.sum("cell").alias("cell")).toPandas()
    first = cells[cells.row == -1].sort_values("at").cell.to_numpy()
    if not len(first):
        return 0, np.zeros(0), np.zeros((0, 0))
    products = cells[cells.row >= 0].sort_values(["row", "at"]).cell.to_numpy()
    width = len(first) - 1
    return int(first[-1]), first[:-1], products.reshape(-1, width) if width else np.zeros((0, 0))


def covariance(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Covariance of ``vectors``, divisor n; ``centre`` is near their mean."""
    n, sums, products = moments(vectors, centre)
    off = sums / max(n, 1)
    return products / max(n, 1) - np.outer(off, off)


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Fit the leading components on all ``vectors`` (column ``vector``).

    Directions without variance have no component, so there may be fewer than asked for.
    """
    n, sums, _ = moments(vectors)
    if not n:
        return Whitening(0, sums, 0.0, np.zeros(0), np.zeros((0, 0)))
    # Less a short number, numbers of single precision and their products are exact, so
    # the order in which tasks are added up changes nothing.
    spread = covariance(vectors, (sums / n).astype(np.float32).astype(float))
    values, directions = leading_eigen(spread, components)
    kept = values > LEAST_VARIANCE * max(values[0], 0) if len(values) else values > 0
    return Whitening(n, sums, float(np.trace(spread)), values[kept], directions[:, kept] / np.sqrt(values[kept]))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (id, vector) with ``whitened``, the value of each component; other columns are left out."""
    rows = vectors.select("id", "vector")
    mean, directions = model.mean, model.directions

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _blocks(batches, "vector"):
            done = (values - mean) @ directions
            ends = np.arange(len(done) + 1, dtype=np.int32) * done.shape[1]
            lists = pa.ListArray.from_arrays(ends, done.reshape(-1))
            yield pa.record_batch([rows.column("id"), rows.column("vector"), lists], names=["id", "vector", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(project, f"id {kind}, vector array<double>, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry of the covariance of ``whitened`` less the identity: zero if all went well."""
    found = covariance(whitened.select(F.col("whitened").alias("vector")), np.zeros(components))
    return float(np.max(np.abs(found - np.eye(len(found))), initial=0.0))
