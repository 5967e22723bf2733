"""Near-duplicate documents by MinHash with tensored tables, confirmed on full sets.

A document's set holds the distinct runs of five words of its lower-cased text.
Two small collections of hashes are computed; the key of table (i, j) combines
hash i of the first with hash j of the second.  So m * m tables cost 2 * m
hashes, and two documents meet in some table with the same probability as if each
table had hashes of its own for nearly square as many.

The tables only say which documents to compare.  Equal sets are first folded into
one.  In each table, a bucket's documents point at the first of them in one random
order, so that most buckets of a group name the same few.  Pointers between
documents whose hashes hardly agree are dropped.  A document leaves its bucket only
if it agrees with the first so well that its own near copies point there too; the
hashes of all that remain in a bucket are compared pair by pair.  What is then
connected is a family.  Its documents are compared on their full sets.

A large family is dealt into blocks over many tasks.  Some of its documents stand in
every block, so that near copies of one text become one group across all blocks.  Only
documents outside the family's largest group must then still meet the others.

Tables that grow with the documents are joined by sorting (the ``merge`` hints).  Spark
would broadcast those that it takes for small, several at a time, by way of its driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskpulse.llm.groups import components, whole_groups
from diskpulse.llm.text import LOWER, Texts, mix, pieces, span_hashes, windows, words
from diskpulse.session import scratch_dir
from diskpulse.sources.tables import store

WORDS = 5
#: MinHash values that one hash of a collection combines.
VALUES = 2
#: Chance that two documents just similar enough meet in no table.
MISSED = 1e-4
#: Agreement of MinHash values below which two documents make no family.
FAMILY = 0.5
#: How far the agreement of few values may stray from the similarity of the sets.
STRAY = 0.1
#: Documents and shingles that one task compares with each other at once.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 4_000_000
#: Documents of other blocks that stand in each block, as a share of its own.
SHARED = 0.05

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, sum_a long, sum_b long, first array<long>, second array<long>, agree binary"
)


def collection_size(similarity: float) -> int:
    """Hashes in each collection, so that a pair at ``similarity`` is missed as rarely as MISSED."""
    return math.ceil(math.log(MISSED / 2) / math.log(1 - similarity**VALUES))


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in rising order, one text after another, and their bounds.

    A text of fewer than five words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    data = LOWER[texts.data]
    starts, ends, owners = words(Texts(texts.first, data, texts.bounds))
    hashes = span_hashes(data, starts, ends)
    shingles, first = windows(hashes, owners, WORDS)
    owner = owners[first]
    counts = np.bincount(owners, minlength=len(texts))
    for few in range(1, WORDS):
        if (counts == few).any():
            own, first = windows(hashes, owners, few)
            short = counts[owners[first]] == few
            shingles, owner = np.append(shingles, own[short]), np.append(owner, owners[first[short]])
    if len(owner) and (owner[1:] < owner[:-1]).any():
        order = np.argsort(owner, kind="stable")
        shingles, owner = shingles[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        shingles[a:b].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _sketches(size: int):
    draw = np.random.default_rng(85).integers(1, 2**63, (2, 2 * size * VALUES), dtype=np.uint64)
    factors, shifts = draw[0] | np.uint64(1), draw[1] << np.uint64(1)

    def lists(values: np.ndarray) -> pa.Array:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1).view(np.int64)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(1)):
                shingles, bounds = shingle_sets(texts)
                n = np.diff(bounds)
                some = n > 0
                least = np.zeros((len(texts), len(factors)), dtype=np.uint64)
                sums = np.zeros((2, len(texts)), dtype=np.uint64)
                if some.any():
                    at = bounds[:-1][some]
                    for k, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
                        least[some, k] = np.minimum.reduceat(shingles * factor + shift, at)
                    for k in (0, 1):
                        sums[k, some] = np.add.reduceat(mix(shingles + factors[k]), at)
                parts = mix(least)
                joined = mix(parts[:, 0::VALUES] * factors[0] + parts[:, 1::VALUES])
                agree = (parts & np.uint64(0xFFFF)).astype("<u2")
                yield pa.record_batch(
                    [
                        batch.column(0).slice(texts.first, len(texts)).cast(pa.int64()),
                        pa.array(n, pa.int64()),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        lists(np.ascontiguousarray(joined[:, :size])),
                        lists(np.ascontiguousarray(joined[:, size:])),
                        pa.array([row.tobytes() for row in agree], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "sum_a", "sum_b", "first", "second", "agree"],
                )

    return sketch


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of MinHash values in which the two documents of each row agree."""
    for batch in batches:
        if batch.num_rows:
            a, b = (_values(batch.column(k)) for k in (2, 3))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array((a == b).mean(axis=1))], names=["a", "b", "share"])


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(len(column), -1)


def _bucket_links(similarity_percent: int):
    """Links the documents of each bucket whose MinHash values agree, from rows sorted by bucket and set size."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.concat_batches([*held, batch])
            bucket = np.stack([rows.column(k).to_numpy() for k in range(3)])
            # The last bucket may go on in the next batch.
            last = int(np.flatnonzero((bucket != bucket[:, -1:]).any(axis=0)).max(initial=-1)) + 1
            if last:
                yield linked(rows.slice(0, last), bucket[:, :last])
            held = [rows.slice(last)]
        for rows in held:
            yield linked(rows, np.stack([rows.column(k).to_numpy() for k in range(3)]))

    def linked(rows: pa.RecordBatch, bucket: np.ndarray) -> pa.RecordBatch:
        number = np.cumsum(np.append(True, (bucket[:, 1:] != bucket[:, :-1]).any(axis=0)))
        sizes, ids, values = rows.column(3).to_numpy(), rows.column(4).to_numpy(), _values(rows.column(5))
        hung = rows.column(6).to_numpy(zero_copy_only=False)
        one, found, step = np.arange(len(ids)), [], 0
        while len(one):
            step += 1
            one = one[one + step < len(ids)]
            # Sets that differ more in size can't be similar enough, nor can any larger one.
            one = one[(number[one] == number[one + step]) & (100 * sizes[one] >= similarity_percent * sizes[one + step])]
            new = one[~(hung[one] & hung[one + step])]
            same = new[(values[new] == values[new + step]).mean(axis=1) >= FAMILY]
            found.append(np.stack([same, same + step]))
        a, b = np.concatenate(found, axis=1)
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before, least = label.copy(), np.minimum(label[a], label[b])
            np.minimum.at(label, a, least)
            np.minimum.at(label, b, least)
            label = label[label]
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.record_batch([pa.array(ids[moved]), pa.array(ids[label[moved]])], names=["a", "b"])

    return compare


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` once for each pair (p, q) of their group's blocks that holds them, so that every two rows meet."""
    own = rows.withColumn("own", F.expr("pmod(xxhash64(doc_id), blocks)"))
    own = own.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    own = own.withColumn("p", F.least("own", "other")).withColumn("q", F.greatest("own", "other"))
    return own.drop("own", "other", "blocks")


def _pointers(sketches: DataFrame) -> DataFrame:
    """Each document of a table's bucket, ``key``, but the first, ``b``; ``n`` documents are in it."""
    first = sketches.select("doc_id", "second", F.posexplode("first").alias("i", "one"))
    keys = first.select("doc_id", "i", "one", F.posexplode("second").alias("j", "two"))
    keys = keys.select("doc_id", F.xxhash64("i", "j", "one", "two").alias("key"))
    chosen = keys.groupBy("key").agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("b"), F.count("*").alias("n"))
    # Spark takes the keys for as few as the documents.
    return keys.join(chosen.where("n > 1").hint("merge"), "key").where("doc_id <> b")


def _families(sketches: DataFrame, similarity_percent: int, folder: str) -> DataFrame:
    """Columns id and root of documents that may be similar, from one row for each distinct set."""
    spark = sketches.sparkSession
    pointers = _pointers(sketches)
    # The only other document of a bucket of two is its first, so nothing remains there.
    pointers.select("key", F.col("doc_id").alias("a"), "b", (F.col("n") > 2).alias("more")).write.parquet(f"{folder}/pointers")
    pointers = spark.read.parquet(f"{folder}/pointers")

    one = sketches.select(F.col("doc_id").alias("a"), F.col("agree").alias("agree_a"))
    two = sketches.select(F.col("doc_id").alias("b"), F.col("agree").alias("agree_b"))
    pairs = pointers.select("a", "b").distinct().join(one.hint("merge"), "a").join(two.hint("merge"), "b").select("a", "b", "agree_a", "agree_b")
    pairs.mapInArrow(_agreement, "a long, b long, share double").write.parquet(f"{folder}/agreement")
    pairs = spark.read.parquet(f"{folder}/agreement")

    left = pointers.where("more").join(pairs.hint("merge"), ["a", "b"]).where(F.col("share") < FAMILY + 1 - similarity_percent / 100 + STRAY)
    left = left.select("key", F.col("a").alias("doc_id"), (F.col("share") >= FAMILY).alias("hung"))
    left.write.parquet(f"{folder}/remaining")
    left = spark.read.parquet(f"{folder}/remaining")
    # Documents that hang on the first are connected already; only the others need comparing.
    blocks = left.groupBy("key").agg(F.count("*").alias("n"), F.count_if(~F.col("hung")).alias("loose")).where("n > 1 and loose > 0")
    blocks = blocks.select("key", F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("long").alias("blocks"))
    left = _in_blocks(left.join(blocks.hint("merge"), "key")).join(sketches.select("doc_id", "n_shingles", "agree").hint("merge"), "doc_id")
    left = left.select("key", "p", "q", "n_shingles", "doc_id", "agree", "hung").repartition("key", "p", "q")
    left = left.sortWithinPartitions("key", "p", "q", "n_shingles")
    links = left.mapInArrow(_bucket_links(similarity_percent), "a long, b long")
    return components(pairs.where(F.col("share") >= FAMILY).select("a", "b").union(links))


def _blocks() -> Column:
    """How many blocks a group of documents needs."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("long")


def _own_blocks(family: DataFrame) -> DataFrame:
    """Each document in one block ``p`` of its family, and a few in all of them."""
    shared = F.expr(f"pmod(xxhash64(doc_id, 'shared'), 1000000) * blocks < {SHARED} * 1000000")
    places = F.when(shared, F.expr("sequence(0L, blocks - 1)")).otherwise(F.array(F.expr("pmod(xxhash64(doc_id), blocks)")))
    return family.select("doc_id", "family", F.explode(places).alias("p"), F.lit(0).cast("long").alias("q"))


def _unconnected_blocks(family: DataFrame, roots: DataFrame) -> DataFrame:
    """Places in which every document outside its family's largest group meets all others of the family.

    ``roots`` has the groups found so far.  Families in one block, or in one group, have no rows.
    """
    rows = family.where("blocks > 1").join(roots.toDF("doc_id", "root").hint("merge"), "doc_id", "left")
    rows = rows.withColumn("part", F.coalesce("root", "doc_id"))
    parts = rows.groupBy("family", "part").agg(F.count("*").alias("n"))
    largest = parts.groupBy("family").agg(F.max(F.struct("n", "part")).getField("part").alias("largest"))
    rows = rows.join(largest, "family")
    outside = rows.where("part <> largest")
    rows = rows.join(outside.groupBy("family").agg(_blocks().alias("outer")), "family")
    own, all_own = F.expr("pmod(xxhash64(doc_id), blocks)"), F.expr("sequence(0L, blocks - 1)")
    outer, all_outer = F.expr("pmod(xxhash64(doc_id), outer)"), F.expr("sequence(0L, outer - 1)")
    meeting = rows.select("doc_id", "family", F.explode(all_outer).alias("p"), own.alias("q"))
    asking = rows.where("part <> largest").select("doc_id", "family", outer.alias("p"), F.explode(all_own).alias("q"))
    return meeting.union(asking).distinct()


def _links(similarity_percent: int):
    """Compares all documents of a block; points each at the smallest id of its linked group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, 3):
            found, lengths, ids = [], [], []
            for batch in group:
                ids.append(batch.column(3).to_numpy())
                for texts in pieces(batch.column(4)):
                    shingles, bounds = shingle_sets(texts)
                    found.append(shingles)
                    lengths.append(np.diff(bounds))
            doc_ids, sizes = np.concatenate(ids), np.concatenate(lengths)
            if len(doc_ids) < 2:
                continue
            label = _linked_groups(np.concatenate(found), sizes, doc_ids, similarity_percent)
            moved = label != doc_ids
            if moved.any():
                yield pa.record_batch([pa.array(doc_ids[moved]), pa.array(label[moved])], names=["a", "b"])

    return compare


def _linked_groups(shingles: np.ndarray, sizes: np.ndarray, ids: np.ndarray, percent: int) -> np.ndarray:
    """The smallest id that each document reaches over links within the block."""
    n = len(ids)
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = np.repeat(np.arange(n), sizes)[shared], column[shared]
    used, column = np.unique(column, return_inverse=True)
    common = np.zeros((n, n), dtype=np.float32)
    width = max(1, 8_000_000 // n)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, len(used), width):
        a, b = np.searchsorted(column, [start, start + width])
        table = np.zeros((n, min(width, len(used) - start)), dtype=np.float32)
        table[row[a:b], column[a:b] - start] = 1
        common += table @ table.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common.astype(np.int64) >= percent * union.astype(np.int64)
    label = ids.copy()
    while True:
        least = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1)
        least = np.minimum(least, label)
        if (least == label).all():
            return label
        label = least


def near_duplicates(docs: DataFrame, similarity_percent: int = 80) -> DataFrame:
    """Columns doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Documents are linked if their sets' intersection is at least
    ``similarity_percent`` of their union; component_id is the smallest doc_id
    that links reach.  Null, empty and blank texts have no shingles and stand
    alone.  Rows with the same doc_id should have the same text.  A row without
    doc_id gets no component and joins no group.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = collection_size(similarity_percent / 100)
    texts.mapInArrow(_sketches(size), SKETCH_SCHEMA).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(SKETCH_SCHEMA).parquet(f"{folder}/sketches")

    same = ["n_shingles", "sum_a", "sum_b"]
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    tables = F.struct("first", "second", "agree")
    one = named.groupBy(*same).agg(F.min("doc_id").alias("least"), F.min_by(tables, "doc_id").alias("tables"))
    one.select(*same, F.col("least").alias("doc_id"), "tables.*").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    hung = _families(distinct, similarity_percent, folder)
    family = hung.union(hung.select(F.col("root").alias("id"), "root").distinct())
    family = family.select(F.col("id").alias("doc_id"), F.col("root").alias("family"))
    family = family.join(distinct.select("doc_id", "n_shingles").hint("merge"), "doc_id")
    # Few families need more than one block.
    large = family.groupBy("family").agg(_blocks().alias("blocks")).where("blocks > 1")
    family = family.join(large, "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    family = store(family, f"{folder}/families")

    def linked(placed: DataFrame) -> DataFrame:
        members = texts.join(placed.hint("merge"), "doc_id").select("family", "p", "q", "doc_id", "text")
        members = members.repartition("family", "p", "q").sortWithinPartitions("family", "p", "q", "doc_id")
        return members.mapInArrow(_links(similarity_percent), "a long, b long")

    roots = components(linked(_own_blocks(family)))
    if not family.where("blocks > 1").isEmpty():
        rest = store(_unconnected_blocks(family, roots), f"{folder}/unconnected")
        if not rest.isEmpty():
            roots = components(roots.toDF("a", "b").union(linked(rest)))

    # Every row gets its component in one join by its set.
    named = distinct.withColumnRenamed("doc_id", "id").join(roots.hint("merge"), "id", "left")
    named.select(*same, F.coalesce("root", "id").alias("component")).write.parquet(f"{folder}/components")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", *same)
        .join(spark.read.parquet(f"{folder}/components").hint("merge"), same, "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
    )
