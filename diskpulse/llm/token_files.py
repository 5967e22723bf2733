"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

Documents are dealt to files by ranges of their id, so the files in order hold
all documents in ascending id order.  A file is a sequence of blocks, one
Parquet row each, and every block can be decoded alone:

``ranks``    the block's token ids, most frequent first (unsigned 32 bit);
``control``  two bits a value, four values a byte: the value's length less one;
``data``     each value, the token's place in ``ranks``, in that many bytes.

The 256 most frequent tokens of a block thus take one byte and two bits.
Spark writes the blocks, so a lost executor leaves no half-written file, and any
store that Spark reaches can hold them.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diskpulse.llm.text import Texts, pieces, span_hashes

#: A block ends with the document that takes it past so many ids.
BLOCK_IDS = 2_000_000
#: Distinct text units whose ids a worker remembers before it starts afresh.
REMEMBERED_UNITS = 3_000_000

BLOCK_SCHEMA = (
    "part int, block int, before long, doc_ids array<long>, lengths array<long>, "
    "ranks binary, control binary, data binary"
)
DOCUMENT_SCHEMA = "part int, before long, doc_id long, n_tokens long, ids_crc32 long"

_SHIFTS = np.arange(4, dtype=np.uint8) * 2
#: For each control byte, the lengths of its four values.
LENGTHS = ((np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3) + 1


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Rank table, control bytes and data bytes of unsigned 32-bit ids."""
    used, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.lexsort((used, -counts))
    rank = np.empty(len(order), dtype=np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    values = rank[places].astype("<u4")
    sizes = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    codes[: len(values)] = sizes - 1
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << _SHIFTS, axis=1).astype(np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return used[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ranks: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` was given."""
    sizes = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    held = np.frombuffer(data + b"\0\0\0", dtype=np.uint8)
    values = held[starts].astype(np.uint32) if n else np.zeros(0, np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(sizes > k)
        if not len(longer):
            break
        values[longer] |= held[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranks, dtype="<u4")[values]


class UnitEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct unit once.

    The tokenizer splits a text before it merges bytes, and never merges across
    some places: before a single space or line feed that a word follows, after
    such a line feed, and between an ASCII letter and punctuation.  Text between
    two such places is a unit; its ids do not depend on its surroundings.
    """

    #: Lead bytes of characters that may be white space beyond ASCII.
    _UNSURE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
    _WORD = (np.arange(256) > 32) & ~_UNSURE
    _ASCII = (np.arange(256) > 32) & (np.arange(256) < 127)
    _LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
    _MARK = _ASCII & ~_LETTER & ~np.isin(np.arange(256), range(48, 58))

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t["content"].encode() for t in json.loads(definition).get("added_tokens", [])]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros((0, 2), np.int64)
        self.ids = np.zeros(0, np.uint32)

    def starts(self, texts: Texts) -> np.ndarray:
        """Where units begin, each text's first byte included."""
        data, n = texts.data, len(texts.data)
        begin = np.zeros(n + 1, dtype=bool)
        if n > 2:
            before, here, after = data[:-2], data[1:-1], data[2:]
            word = self._WORD[after]
            begin[1 : n - 1] = (here == 32) & word
            line = (here == 10) & word & self._ASCII[before]
            begin[1 : n - 1] |= line
            begin[2:n] |= line
            begin[1:n] |= self._LETTER[data[:-1]] & self._MARK[data[1:]]
        whole = data.tobytes() if self.special else b""
        for token in self.special:
            at = whole.find(token)
            while at >= 0:
                text = int(np.searchsorted(texts.bounds, at, side="right")) - 1
                begin[texts.bounds[text] : texts.bounds[text + 1]] = False
                at = whole.find(token, int(texts.bounds[text + 1]))
        begin[texts.bounds] = True
        return np.flatnonzero(begin[:n])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = self.starts(texts)
        ends = np.append(starts[1:], len(texts.data))
        found, first, inverse = np.unique(
            span_hashes(texts.data, starts, ends), return_index=True, return_inverse=True
        )
        if len(self.hashes) > REMEMBERED_UNITS:
            self._forget()
        self._learn(texts.data, found, starts[first], ends[first])
        at, size = self.places[np.searchsorted(self.hashes, found)][inverse].T
        total = np.cumsum(size)
        ids = self.ids[np.repeat(at - (total - size), size) + np.arange(total[-1])]
        upto = np.concatenate([[0], total])[np.searchsorted(starts, texts.bounds)]
        return ids, np.diff(upto)

    def _learn(self, data: np.ndarray, found: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        near = np.searchsorted(self.hashes, found)
        new = np.ones(len(found), dtype=bool)
        inside = near < len(self.hashes)
        new[inside] = self.hashes[near[inside]] != found[inside]
        if not new.any():
            return
        held = data.tobytes()
        strings = [held[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        flat: list[int] = []
        ends_at = []
        for coded in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False):
            flat += coded.ids
            ends_at.append(len(flat))
        size = np.diff(np.array(ends_at, dtype=np.int64), prepend=0)
        place = np.stack([np.cumsum(size) - size + len(self.ids), size], axis=1)
        self.ids = np.concatenate([self.ids, np.array(flat, dtype=np.uint32)])
        self.hashes = np.insert(self.hashes, near[new], found[new])
        self.places = np.insert(self.places, near[new], place, axis=0)


_ENCODERS: dict[int, UnitEncoder] = {}


def encoder(definition: str) -> UnitEncoder:
    """This worker's encoder for a tokenizer; it keeps what earlier tasks learnt."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = UnitEncoder(definition)
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of ``docs`` (doc_id, text), each text closed by ``end_id``, to a new folder.

    Null and empty texts give the end id alone.  Rows with a null id come first;
    rows that share an id stand side by side, ordered by text.  Other columns are
    left out.  An empty table gives a folder without blocks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        part = TaskContext.get().partitionId()
        state = {"block": 0, "before": 0}
        doc_ids: list[int | None] = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            every, sizes = np.concatenate(ids), np.concatenate(lengths)
            ranks, control, data = pack(every)
            row = [part, state["block"], state["before"], doc_ids[:], sizes.tolist(), ranks, control, data]
            state["block"] += 1
            state["before"] += len(every)
            for held in (doc_ids, lengths, ids):
                held.clear()
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())] + [pa.binary()] * 3
            names = ["part", "block", "before", "doc_ids", "lengths", "ranks", "control", "data"]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

        for batch in batches:
            keys = batch.column(0)
            for texts in pieces(batch.column(1)):
                own, sizes = coder.encode(texts)
                ids.append(np.insert(own, np.cumsum(sizes), end_id))
                lengths.append(sizes + 1)
                doc_ids += keys[texts.first : texts.first + len(texts)].to_pylist()
                if sum(map(len, ids)) >= BLOCK_IDS:
                    yield block()
        if ids:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row a document: doc_id, start, n_tokens and ids_crc32, decoded from the files.

    ``start`` is the number of ids of all documents before it; ``ids_crc32`` the
    unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["lengths"], dtype=np.int64)
                ids = unpack(row["ranks"], row["control"], row["data"], int(sizes.sum())).astype("<u4")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch(
                    [
                        pa.array([row["part"]] * len(sizes), pa.int32()),
                        pa.array(ends - sizes + row["before"], pa.int64()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "before", "doc_id", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row a file: few enough for a running sum in one task.
    files = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    begin = files.select(
        "part",
        (F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("ids")).alias("begin"),
    )
    return (
        blocks.mapInArrow(decode, DOCUMENT_SCHEMA)
        .join(begin, "part")
        .select("doc_id", (F.col("begin") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )
