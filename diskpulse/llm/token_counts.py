"""Exact token counts of every prefix of a text, by dynamic programming.

The counts answer how many tokens a cut text has, where to cut it for a budget and
whether it fits a limit, without encoding anything again.  A cut can change tokens
before it ("token" cut to "toke" is encoded anew), so a running sum over the tokens
of the whole text would be wrong.

In byte-pair encoding, the tokens of a string without the last one are the tokens of
what they cover.  So each prefix ends in the one token that can follow the last token
of the prefix before it, and has one token more than that prefix.  Two tokens can
follow each other if no merge across their border comes before those that make them.

The tokenizer first splits a text into pieces that it encodes one by one.  Some places,
such as the end of a word before a space, separate pieces in every prefix.  Text between
two such places repeats a lot: each distinct part is worked out once in a task.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskpulse.llm.text import Texts, pieces, span_hashes

#: Several characters of white space (as Unicode defines it) before something else.
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}+(?!\Z)")
#: A word of one piece, and how the tokenizer writes a space.
_PLAIN_WORD = re.compile(r" ?[A-Za-z]+\Z")
_SPACE_BYTE = "Ġ"
#: Endings that are pieces of their own; cut by a letter, the apostrophe stands alone.
_ENDINGS = ("'re", "'ve", "'ll")

#: Characters of distinct parts that a task remembers before it starts afresh.
REMEMBERED_CHARS = 20_000_000

_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES, [*range(65, 91), *range(97, 123)])
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER
#: Second bytes of the letters from À to ÿ, whose first is 0xC3.
_ACCENTED = (_BYTES >= 0x80) & (_BYTES < 0xC0) & ~np.isin(_BYTES, [0x97, 0xB7])


class PrefixCounter:
    """Counts tokens of prefixes; ``definition`` is the JSON text of a byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        splitter, added = spec["pre_tokenizer"], spec.get("added_tokens", [])
        if splitter["type"] != "ByteLevel" or not splitter["use_regex"] or splitter["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers that split texts by pattern are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.merges = {pair: rank for rank, pair in enumerate(merges)}
        #: For each merged token when it is made, and from what.
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.merges.items()}
        if len(self.made) != len(merges):
            raise ValueError("a token that several merges make is not supported")
        self.added = sorted((t["content"] for t in added), key=len, reverse=True)
        self.any_added = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        self.pairs: dict[tuple[str, str], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.pairs.clear()
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros((0, 2), np.int64)
        self.counts = np.zeros(0, np.int32)

    def count(self, text: str) -> list[int]:
        """Tokens of each prefix of a text, by characters."""
        if _PLAIN_WORD.match(text):
            return self.count_bytes(text.replace(" ", _SPACE_BYTE))
        found: list[int] = []
        done = 0
        for token in self.any_added.finditer(text):
            # Cut inside the added token, all of it is plain text.
            base = found[-1] if found else 0
            found += [base + n for n in self.count_plain(text[done : token.end()])]
            found[-1] = 1 + (found[token.start() - 1] if token.start() else 0)
            done = token.end()
        base = found[-1] if found else 0
        return found + [base + n for n in self.count_plain(text[done:])]

    def count_plain(self, whole: str) -> list[int]:
        found: list[int] = []
        for piece, (start, end) in self.split(whole):
            text = whole[start:end]
            counts = self.count_bytes(piece)
            if len(piece) > len(text):
                counts = [counts[k - 1] for k in accumulate(len(c.encode()) for c in text)]
            if text in _ENDINGS:
                counts[1] = 2
            base = found[-1] if found else 0
            found += [base + n for n in counts]
        for blanks in _BLANKS.finditer(whole):
            # They are one piece at the end of a text, but leave the last one to what follows.
            (piece, _), = self.split(blanks[0])
            before = found[blanks.start() - 1] if blanks.start() else 0
            found[blanks.end() - 1] = before + self.count_bytes(piece)[-1]
        return found

    def count_bytes(self, piece: str) -> list[int]:
        """Tokens of each prefix of a piece, which has one character a byte."""
        last, counts = [""], [0]
        made, pairs = self.made, self.pairs
        start = 0
        for end in range(1, len(piece) + 1):
            # Mostly the last token grows; else look for it from the end.
            token, tried = piece[start:end], end
            while True:
                # A single byte always is a token.
                if token in made or start == end - 1:
                    holds = pairs.get((last[start], token))
                    if holds is None:
                        holds = pairs[last[start], token] = not start or self._border_holds(last[start], token)
                    if holds:
                        break
                tried -= 1
                start = tried
                token = piece[start:end]
            last.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]

    def _border_holds(self, left: str, right: str) -> bool:
        """Undo both tokens' merges, latest first, and look for a merge across the border that came before the next."""
        left_next = right_next = math.inf
        while True:
            across = self.merges.get((left, right))
            # Of equal merges the one further left comes first.
            if across is not None and across < left_next and across <= right_next:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or left_made is not None and left_made[0] > right_made[0]:
                left_next, _, left = left_made
            else:
                right_next, right, _ = right_made

    def starts(self, texts: Texts) -> np.ndarray:
        """Where parts begin that have pieces of their own in every prefix, each text's first byte included."""
        data, n = texts.data, len(texts.data)
        begin = np.zeros(n + 1, dtype=bool)
        before, here = data[:-1], data[1:]
        letter = _LETTER[before]
        letter[1:] |= (data[:-2] == 0xC3) & _ACCENTED[before[1:]]
        begin[1:n] = letter & ((here < 128) & ~_LETTER[here]) | _MARK[before] & _SPACE[here]
        whole = data.tobytes() if self.added else b""
        for token in self.added:
            # Texts with added tokens are rare; each stays in one part.
            at = whole.find(token.encode())
            while at >= 0:
                text = int(np.searchsorted(texts.bounds, at, side="right")) - 1
                begin[texts.bounds[text] : texts.bounds[text + 1]] = False
                at = whole.find(token.encode(), int(texts.bounds[text + 1]))
        begin[texts.bounds] = True
        return np.flatnonzero(begin[:n])

    def prefixes(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each prefix of each text, and how many prefixes each text has."""
        if not len(texts.data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        starts = self.starts(texts)
        ends = np.append(starts[1:], len(texts.data))
        found, first, inverse = np.unique(span_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.counts) > REMEMBERED_CHARS:
            self._forget()
        self._learn(texts.data, found, starts[first], ends[first])
        at, size = self.places[np.searchsorted(self.hashes, found)][inverse].T
        upto = np.cumsum(size)
        tokens = np.cumsum(self.counts[at + size - 1])
        # What stands before a part counts from the text's beginning.
        begins = np.searchsorted(starts, texts.bounds)
        before = np.concatenate([[0], tokens])
        own = before[:-1] - np.repeat(before[begins[:-1]], np.diff(begins))
        counts = self.counts[np.repeat(at - (upto - size), size) + np.arange(upto[-1])]
        return counts + np.repeat(own, size).astype(np.int32), np.diff(np.concatenate([[0], upto])[begins])

    def _learn(self, data: np.ndarray, found: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        near = np.searchsorted(self.hashes, found)
        new = np.ones(len(found), dtype=bool)
        inside = near < len(self.hashes)
        new[inside] = self.hashes[near[inside]] != found[inside]
        held, flat, sizes = data.tobytes(), [], []
        for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True):
            counts = self.count(held[a:b].decode())
            flat += counts
            sizes.append(len(counts))
        size = np.array(sizes, dtype=np.int64)
        place = np.stack([np.cumsum(size) - size + len(self.counts), size], axis=1)
        self.counts = np.concatenate([self.counts, np.array(flat, dtype=np.int32)])
        self.hashes = np.insert(self.hashes, near[new], found[new])
        self.places = np.insert(self.places, near[new], place, axis=0)


_COUNTERS: dict[str, PrefixCounter] = {}


def counter(definition: str) -> PrefixCounter:
    """This worker's counter for a tokenizer; it keeps what earlier tasks worked out."""
    if definition not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[definition] = PrefixCounter(definition)
    return _COUNTERS[definition]


def prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``prefix_tokens`` of each row of ``docs`` (doc_id, text).

    ``prefix_tokens`` holds the token count of each prefix, by characters, from the first
    character to the whole text; store it to answer questions with :func:`tokens_upto`
    and :func:`longest_prefix`.  Null and empty texts have no prefixes.  Repeated rows and
    null ids stay; other columns are left out.  A text is held whole in one task, with some
    hundred bytes a character.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = counter(shared.value).prefixes
        for batch in batches:
            for texts in pieces(batch.column(2)):
                counts, sizes = prefixes(texts)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                own = batch.slice(texts.first, len(texts))
                columns = [own.column(0), own.column(1), pa.ListArray.from_arrays(ends, counts)]
                yield pa.record_batch(columns, names=["doc_id", "n_bytes", "prefix_tokens"])

    text = F.col("text").cast("string")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text
    )
    return rows.mapInArrow(count, "doc_id long, n_bytes long, prefix_tokens array<int>")


def tokens_upto(counts: Column, n_chars: Column | int) -> Column:
    """Tokens of a text that is cut after ``n_chars`` characters, from its prefix counts."""
    at = F.least(F.size(counts), n_chars if isinstance(n_chars, Column) else F.lit(n_chars))
    return F.when(at > 0, F.get(counts, at - 1)).otherwise(0).cast("long")


def longest_prefix(counts: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens, from prefix counts."""
    fitting = F.transform(counts, lambda n, at: F.when(n <= budget, at + 1))
    return F.coalesce(F.array_max(fitting), F.lit(0))
