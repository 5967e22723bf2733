"""Find benchmark items in documents, also with a few words changed, by CGK embedding.

Edit distance can't be hashed, Hamming distance can.  The CGK embedding turns one
into the other: it walks over the words and at each step writes down the present
word, then stays or moves on as a random bit of that word says.  Two texts that
differ by few edits soon walk in step again, so most of what they write agrees.
Tables keyed by a few sampled steps then bring likely places together, and the
edit distance of item and place decides.

Every place of a document is looked up.  Items are entered at every word, so that
an edit spoils only the entries around it.  Very short items leave no room for edits
and are looked up as they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskpulse.llm.text import LOWER, Texts, mix, pieces, runs, span_hashes, windows

#: Shorter items must stand in a text word for word.
LEAST_WORDS = 8
#: Share of an item's words that may be inserted, dropped or replaced.
EDITS = 0.15
#: Steps of the walk; it can't leave an item of LEAST_WORDS.
STEPS = LEAST_WORDS
#: Steps sampled for a key, and embeddings with a table each.
SAMPLED = 7
TABLES = 6
#: Words that a walk must have moved on; the others stand for one or two common words.
LEAST_MOVES = 2
#: Distinct items that are sent to every task at once; more take more passes.
BLOCK_ITEMS = 50_000

_FILTER_BITS = 20
#: Letters and digits; bytes beyond ASCII count as letters.
_WORD = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
#: Characters of three bytes, by code point: 1 for those of scripts without spaces (Thai, Lao,
#: Burmese, Khmer, kana, Chinese), 2 for East Asian punctuation.
_KINDS = np.zeros(1 << 16, dtype=np.uint8)
for _first, _last in ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF)):
    _KINDS[_first : _last + 1] = 1
for _first, _last in ((0x3000, 0x3004), (0x3008, 0x303F), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)):
    _KINDS[_first : _last + 1] = 2


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each word, without case and punctuation.

    In scripts without spaces, every character is a word.
    """
    data, inside = texts.data, _WORD[texts.data]
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[lead < len(data) - 2]
    one, two, three = (data[lead + k].astype(np.int64) & 63 for k in range(3))
    kinds = _KINDS[((one & 15) << 12) | (two << 6) | three]
    # Of the characters of four bytes, those from U+20000 on are Chinese.
    long = data[lead] >= 0xF0
    kinds[long] = (data[lead[long]] == 0xF0) & (two[long] >= 32)
    size = 3 + long
    for k in range(4):
        inside[lead[(kinds > 0) & (size > k)] + k] = False
    starts, ends, owners = runs(inside, texts.bounds)
    alone = kinds == 1
    if alone.any():
        starts, ends = np.append(starts, lead[alone]), np.append(ends, (lead + size)[alone])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        owners = np.searchsorted(texts.bounds, starts, side="right") - 1
    return span_hashes(LOWER[data], starts, ends), owners


class ItemTables:
    """Hash tables of benchmark items, one for each random embedding."""

    def __init__(self, items: dict[bytes, list[str]]):
        """``items``: names by word hashes (little-endian, 64 bit)."""
        self.names = list(items.values())
        self.words = [np.frombuffer(key, dtype="<u8") for key in items]
        self.bag = np.zeros((len(items), 1 << 12), dtype=bool)
        for k, words in enumerate(self.words):
            self.bag[k, words & np.uint64(0xFFF)] = True
        length = np.array([len(words) for words in self.words], dtype=np.int64)
        first = np.cumsum(length) - length
        self.item = np.repeat(np.arange(len(items)), length)
        self.offset = np.arange(len(self.item)) - first[self.item]
        start = np.arange(len(self.item))
        every = np.concatenate([*self.words, np.zeros(STEPS, np.uint64)]).astype(np.uint64)
        #: For each length of short items, the hashes of their word sequences and the items.
        self.phrases = []
        for width in range(1, LEAST_WORDS):
            own = np.flatnonzero(length == width)
            if len(own):
                hashes = windows(np.concatenate([self.words[k] for k in own]), np.repeat(own, width), width)[0]
                order = np.argsort(hashes)
                self.phrases.append((width, hashes[order], own[order]))
        rng = np.random.default_rng(9)
        self.tables = []
        for _ in range(TABLES):
            steps = np.sort(rng.choice(STEPS, SAMPLED, replace=False)).tolist()
            factor = rng.integers(1, 2**63, dtype=np.uint64) | np.uint64(1)
            keys, filters = [np.zeros(len(start), np.uint64)], []
            for at in self._walk(every, start, steps, factor):
                keys.append(mix(keys[-1] + every[at]))
            # Walks that leave their item say nothing about it.
            inside = (at < (first + length)[self.item]) & (length >= LEAST_WORDS)[self.item]
            entries = np.flatnonzero(inside & (at - start >= LEAST_MOVES))
            for key in keys[1:]:
                seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
                seen[key[entries] >> np.uint64(64 - _FILTER_BITS)] = True
                filters.append(seen)
            order = entries[np.argsort(keys[-1][entries], kind="stable")]
            self.tables.append((steps, factor, filters, keys[-1][order], order))

    @staticmethod
    def _walk(words: np.ndarray, at: np.ndarray, steps: list[int], factor: np.uint64) -> Iterator[np.ndarray]:
        """Where the walks are at the sampled steps; a sent array tells which of them go on."""
        bits = (mix(words * factor) & np.uint64(0xFFFF)).astype(np.uint16)
        step = 0
        for sampled in steps:
            while step < sampled:
                at = at + ((bits[at] >> np.uint16(step)) & np.uint16(1))
                step += 1
            alive = yield at
            if alive is not None:
                at = at[alive]
                yield at

    def find(self, words: np.ndarray, owners: np.ndarray, n: int) -> list[list[str]]:
        """Names of the items in each of ``n`` texts, sorted."""
        found: list[set[int]] = [set() for _ in range(n)]
        if len(words) and len(self.item):
            padded = np.append(words, np.zeros(STEPS, np.uint64))
            places = np.unique(np.concatenate([self._candidates(padded, len(words), *table) for table in self.tables]))
            item, start = places >> 40, (places & ((1 << 40) - 1)) - (1 << 39)
            for k in np.unique(item).tolist():
                for text in self._confirm(k, start[item == k], words, owners):
                    found[text].add(k)
        for width, known, own in self.phrases:
            hashes, first = windows(words, owners, width)
            near = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero(known[near] == hashes)
            for text, k in np.unique(np.stack([owners[first[hit]], own[near[hit]]]), axis=1).T.tolist():
                found[text].add(k)
        return [sorted({name for k in own for name in self.names[k]}) for own in found]

    def _candidates(self, words, n, steps, factor, filters, keys, order) -> np.ndarray:
        """Item and first word of each place that a table brings up, as one number."""
        alive, key = np.arange(n), np.zeros(n, np.uint64)
        walk = self._walk(words, alive, steps, factor)
        for seen in filters:
            key = mix(key + words[next(walk)])
            good = np.flatnonzero(seen[key >> np.uint64(64 - _FILTER_BITS)])
            alive, key = alive[good], key[good]
            walk.send(good)
        low, high = np.searchsorted(keys, key, side="left"), np.searchsorted(keys, key, side="right")
        times = high - low
        entry = order[np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())]
        return (self.item[entry] << 40) + np.repeat(alive, times) - self.offset[entry] + (1 << 39)

    def _confirm(self, k: int, starts: np.ndarray, words: np.ndarray, owners: np.ndarray) -> set[int]:
        """Texts that hold item ``k`` near one of the places with few enough edits."""
        item = self.words[k]
        edits = int(EDITS * len(item))
        width = len(item) + 2 * edits
        out: set[int] = set()
        for some in np.array_split(starts, -(-len(starts) // 20_000)):
            at = some[:, None] - edits + np.arange(width)
            middle = np.clip(some + len(item) // 2, 0, len(words) - 1)
            inside = (at >= 0) & (at < len(words))
            at = np.clip(at, 0, len(words) - 1)
            inside &= owners[at] == owners[middle][:, None]
            place = words[at]
            likely = (inside & self.bag[k, place & np.uint64(0xFFF)]).sum(axis=1) >= len(item) - edits
            place, inside, text = place[likely], inside[likely], owners[middle][likely]
            # Row by row, the fewest edits that turn the item's start into words ending here.
            steps = np.arange(width + 1)
            best = np.zeros((len(place), width + 1), dtype=np.int64)
            for row, word in enumerate(item, start=1):
                change = best[:, :-1] + ~((place == word) & inside)
                least = np.minimum(best[:, 1:] + 1, change)
                least = np.concatenate([np.full((len(place), 1), row), least], axis=1)
                best = np.minimum.accumulate(least - steps, axis=1) + steps
            out |= set(text[best.min(axis=1) <= edits].tolist())
        return out


def _blocks(benchmark: DataFrame) -> Iterator[dict[bytes, list[str]]]:
    """Names of items by their words, in blocks of bounded size."""
    items: dict[bytes, list[str]] = defaultdict(list)
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    for name, text in rows.toLocalIterator():
        words = word_hashes(next(pieces(pa.array([text]))))[0]
        if len(words):
            items[words.astype("<u8").tobytes()].append(name or "")
        if len(items) >= BLOCK_ITEMS:
            yield dict(items)
            items.clear()
    if items:
        yield dict(items)


def _searcher(shared: Broadcast):
    """Looks up the texts of a column in the tables sent."""

    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            names = []
            for texts in pieces(column):
                names += shared.value.find(*word_hashes(texts), len(texts))
            yield pa.array(names, pa.list_(pa.string()))

    return search


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the column ``benchmark_items``: ids, as text, of the items each text holds.

    ``docs`` needs a ``text`` column, ``benchmark`` item_id and text.  An item counts
    as held if at most 15 % of its words differ, case and punctuation aside; one under
    eight words if these stand in the text as they are.  Each character of a script
    without spaces is a word.  Null texts hold nothing; null items and items without
    words are never held; an item without id has the empty name.
    """
    found = [F.array().cast("array<string>")]
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(ItemTables(items))
        found.append(F.arrow_udf(_searcher(shared), "array<string>")(F.col("text").cast("string")))
    return docs.withColumn("benchmark_items", F.concat(*found))
