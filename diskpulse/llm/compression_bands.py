"""Quality rules on how well a text compresses, as a whole and chunk by chunk.

Templated and repeated text compresses far better than prose, keys, hashes and
noise far worse.  How well prose compresses depends on its length, because
zstandard learns as it goes; so each length has its own limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskpulse.llm.text import SPACE, Texts, per_text, pieces, repeated, runs, span_hashes, windows, words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 5


@dataclass(frozen=True)
class Band:
    """Limits of compressed size over size for texts of at least ``least_bytes``."""

    least_bytes: int
    lowest: float
    highest: float


#: Shorter texts hold too little to tell; frame overhead dominates their size.
WHOLE = (
    Band(200, 0.45, 0.95),
    Band(500, 0.4, 0.85),
    Band(1_000, 0.35, 0.75),
    Band(10_000, 0.3, 0.65),
    Band(100_000, 0.2, 0.6),
)
CHUNK_BYTES = 4096
#: Prose has about 0.48 in a whole chunk, keys and encoded data in base64 0.76.
CHUNKS = (Band(1_000, 0.2, 0.8), Band(CHUNK_BYTES, 0.2, 0.72))
LEVEL = 3

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, lowest_chunk double, highest_chunk double"
)


def counts(texts: Texts) -> dict[str, np.ndarray]:
    """Plain counts of each text: words, their characters, symbols, repeated lines and words."""
    starts, ends, owners = words(texts)
    line_starts, line_ends, line_owners = runs(texts.data != 10, texts.bounds)
    with_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    _, earlier = repeated(span_hashes(texts.data, line_starts[with_word], line_ends[with_word]), line_owners[with_word])

    shingles, first = windows(span_hashes(texts.data, starts, ends), owners, WINDOW)
    elsewhere, _ = repeated(shingles, owners[first])
    covered = np.zeros(len(starts) + WINDOW, dtype=np.int64)
    np.add.at(covered, first[elsewhere], 1)
    np.add.at(covered, first[elsewhere] + WINDOW, -1)

    n = len(texts)
    return {
        "n_words": np.bincount(owners, minlength=n),
        "word_chars": per_text(~SPACE[texts.data] & ((texts.data & 0xC0) != 0x80), texts.bounds),
        "n_symbols": per_text(SYMBOLS[texts.data], texts.bounds),
        "n_dup_lines": np.bincount(line_owners[with_word][earlier], minlength=n),
        "n_repeat_words": np.bincount(owners[np.cumsum(covered)[: len(starts)] > 0], minlength=n),
    }


def within(size: int, ratio: float, bands: tuple[Band, ...]) -> bool:
    """Whether a text or chunk of ``size`` bytes has a ratio that its band allows."""
    own = [band for band in bands if band.least_bytes <= size]
    return not own or own[-1].lowest <= ratio <= own[-1].highest


def compression_bands(
    docs: DataFrame,
    whole: tuple[Band, ...] = WHOLE,
    chunks: tuple[Band, ...] = CHUNKS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Counts, compression ratios and the verdict ``kept`` of each row of ``docs`` (doc_id, text).

    Texts with fewer than ten words, or with over a fifth of their words in
    repeated windows of five, fail before compression counts (``base_failed``).
    ``ratio`` is the whole text's, the other two those of its chunks of
    ``chunk_bytes``, of which the last ends with the text.  Null and empty texts have no ratio and fail.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packer = zstandard.ZstdCompressor(level=LEVEL)

        def ratio(part: memoryview) -> float:
            return len(packer.compress(part)) / len(part)

        for batch in batches:
            for texts in pieces(batch.column(1)):
                found = counts(texts)
                failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
                data, rows = memoryview(np.ascontiguousarray(texts.data)), []
                for k, (a, b) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True)):
                    if a == b:
                        rows.append((False, None, None, None))
                        continue
                    total = ratio(data[a:b])
                    starts = [*range(a, b - chunk_bytes, chunk_bytes), max(a, b - chunk_bytes)]
                    parts = [(min(b - s, chunk_bytes), s) for s in starts]
                    ratios = [(n, ratio(data[s : s + n]) if n < b - a else total) for n, s in parts]
                    good = within(b - a, total, whole) and all(within(n, r, chunks) for n, r in ratios)
                    rows.append((good and not failed[k], total, min(r for _, r in ratios), max(r for _, r in ratios)))
                kept, *measured = zip(*rows, strict=True)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(texts.first, len(texts)).cast(pa.int64()),
                        *(pa.array(v, pa.int64()) for v in found.values()),
                        pa.array(failed),
                        pa.array(kept, pa.bool_()),
                        *(pa.array(v, pa.float64()) for v in measured),
                    ],
                    names=[field.split()[0] for field in SCHEMA.split(", ")],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(judge, SCHEMA)
