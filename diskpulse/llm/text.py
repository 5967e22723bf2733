"""Whole-column text work on Arrow buffers: words, lines and their hashes.

The functions take the bytes of many texts at once, so a batch costs a few
numpy passes instead of a Python loop over words.  A word is a run of bytes
other than the ASCII white space ``\\x20`` and ``\\x09-\\x0D``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is taken alone.
PIECE_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


@dataclass
class Texts:
    """The bytes of several texts, one after another; text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[Texts]:
    """The texts of a column in runs of about ``most`` bytes; null counts as empty."""
    if not len(column):
        return
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, side="right")) - 1)
        yield Texts(start, everything[ends[start] : ends[stop]], ends[start : stop + 1] - ends[start])
        start = stop


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each run of marked bytes; no run crosses a text's end."""
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3
    before = np.empty(len(inside), dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    cuts = bounds[1:-1]
    before[cuts[cuts < len(inside)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(inside), dtype=bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word."""
    return runs(~SPACE[texts.data], texts.bounds)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_MULTIPLIER, -1, 2**64)
    out = []
    for factor in (_MULTIPLIER, inverse):
        steps = np.full(n, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running polynomial sum over all bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = max(PIECE_BYTES + 1, 1 << int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each window of ``width`` words inside one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(_MULTIPLIER) + hashes[k : k + n]
    whole = np.flatnonzero(owners[:n] == owners[width - 1 :])
    return mix(out[whole]), whole


def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many bytes, or other things in text order, are marked between each two bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), bounds))


def repeated(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two marks for each hash: it stands elsewhere in its text, and it stands earlier in it."""
    keys = mix(hashes + owners.astype(np.uint64) * np.uint64(_MULTIPLIER))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    elsewhere, earlier = np.zeros((2, len(keys)), dtype=bool)
    earlier[order[1:]] = same
    elsewhere[order[1:]] |= same
    elsewhere[order[:-1]] |= same
    return elsewhere, earlier
