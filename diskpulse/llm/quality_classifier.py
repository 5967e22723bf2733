"""Document quality by attention over passages (multiple-instance learning).

Only whole documents carry labels, yet a bad document may be bad in one place.
So every passage is encoded alone, gated attention learns how much each passage
counts, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskpulse.llm.text import LOWER, Texts, pieces, span_hashes, words

#: Labelled documents to learn from at most.
SAMPLE_DOCUMENTS = 6000
#: Passages to learn from in each of them at most; scores always count all.
SAMPLE_PASSAGES = 64
PASSAGE_WORDS = 100

#: Byte classes: each ASCII mark for itself, letters by case, digits, white space, other bytes.
_CLASSES = np.full(256, 0, dtype=np.int64)
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASSES[_MARKS] = np.arange(len(_MARKS)) + 1
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58] = len(_MARKS) + 1, len(_MARKS) + 2, len(_MARKS) + 3
_CLASSES[[9, 11, 12, 13, 32]], _CLASSES[10] = len(_MARKS) + 4, len(_MARKS) + 5
N_CLASSES = len(_MARKS) + 6
WORD_BUCKETS = 64
FEATURES = N_CLASSES + WORD_BUCKETS + 3


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and where each text's passages start.

    Shares of byte classes and of hashed lower-case words, the mean word length,
    the spread of words and the share that repeats the word before.  A text without words is one passage of zeros.
    """
    starts, ends, owners = words(texts)
    n_words = np.bincount(owners, minlength=len(texts))
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(n_passages)])
    total = first[-1]
    table = np.zeros((total, FEATURES), dtype=np.float32)
    if len(starts):
        nth = np.arange(len(starts)) - (np.cumsum(n_words) - n_words)[owners]
        passage = first[owners] + nth // PASSAGE_WORDS
        begins = np.flatnonzero(np.diff(passage, prepend=-1))
        upto = np.append(starts[begins], len(texts.data))
        own = np.repeat(np.append(-1, passage[begins]), np.diff(np.append(0, upto)))
        inside = own >= 0
        cells = own[inside] * N_CLASSES + _CLASSES[texts.data[inside]]
        bytes_by = np.bincount(cells, minlength=total * N_CLASSES).reshape(total, N_CLASSES)
        table[:, :N_CLASSES] = bytes_by / np.maximum(1, bytes_by.sum(axis=1, keepdims=True))
        hashes = span_hashes(LOWER[texts.data], starts, ends)
        count = np.maximum(1, np.bincount(passage, minlength=total))
        buckets = passage * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
        by_word = np.bincount(buckets, minlength=total * WORD_BUCKETS).reshape(total, -1)
        table[:, N_CLASSES:-3] = by_word / count[:, None]
        again = np.append(False, (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1]))
        table[:, -3] = np.bincount(passage[again], minlength=total) / count
        table[:, -2] = np.bincount(passage, weights=ends - starts, minlength=total) / count / 10
        table[:, -1] = (by_word > 0).sum(axis=1) / np.minimum(count, WORD_BUCKETS)
    return table, first


def _drawn(table: np.ndarray) -> np.ndarray:
    """The passages of one document to learn from, in their order."""
    if len(table) <= SAMPLE_PASSAGES:
        return table
    return table[np.sort(np.random.default_rng(len(table)).choice(len(table), SAMPLE_PASSAGES, replace=False))]


class AttentionModel:
    """Encoder, gated attention and scorer, trained by gradient descent on documents' labels."""

    SHAPES = {
        "encode": (FEATURES, 32),
        "encode_0": (32,),
        "attend": (32, 16),
        "gate": (32, 16),
        "weigh": (16,),
        "score": (32,),
        "score_0": (1,),
    }

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.w = {k: rng.normal(0, s[0] ** -0.5, s) * (k[-1] != "0") for k, s in self.SHAPES.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, table: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, at, sizes = self.w, first[:-1], np.diff(first)
        x = np.clip((table - self.mean) / self.scale, -8, 8)
        h = np.maximum(0, x @ w["encode"] + w["encode_0"])
        t, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = (t * g) @ w["weigh"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, at), sizes))
        a = e / np.repeat(np.add.reduceat(e, at), sizes)
        z = np.add.reduceat(a[:, None] * h, at)
        p = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score_0"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p}

    def scores(self, table: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each document's chance of label 1; ``first`` has the bounds of its passages."""
        return self._forward(table, first)["p"]

    def _gradients(self, table: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, at, sizes, f = self.w, first[:-1], np.diff(first), self._forward(table, first)
        d = (f["p"] - labels) / len(labels)
        dz = np.repeat(d[:, None] * w["score"], sizes, axis=0)
        da = (dz * f["h"]).sum(axis=1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, at), sizes))
        dt = de[:, None] * w["weigh"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * w["weigh"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["attend"].T + dg @ w["gate"].T) * (f["h"] > 0)
        return {
            "encode": f["x"].T @ dh,
            "encode_0": dh.sum(axis=0),
            "attend": f["h"].T @ dt,
            "gate": f["h"].T @ dg,
            "weigh": (f["t"] * f["g"]).T @ de,
            "score": f["z"].T @ d,
            "score_0": np.array([d.sum()]),
        }

    def fit(self, table: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 12, batch: int = 64) -> None:
        """Adam over shuffled batches of documents; without labels the model scores 0.5 or so."""
        if not len(labels):
            return
        self.mean, self.scale = table.mean(axis=0), table.std(axis=0) + 1e-3
        rng, step = np.random.default_rng(2), 0
        moments = {k: np.zeros((2, *v.shape)) for k, v in self.w.items()}
        for _ in range(rounds):
            for chosen in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch)):
                sizes = np.diff(first)[chosen]
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                rows = np.repeat(first[chosen] - bounds[:-1], sizes) + np.arange(bounds[-1])
                step += 1
                for k, g in self._gradients(table[rows], bounds, labels[chosen]).items():
                    g = g + 1e-4 * self.w[k]
                    m = moments[k]
                    m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g**2
                    self.w[k] = self.w[k] - 0.003 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> AttentionModel:
    """Fit on ``labels`` (doc_id, label 0 or 1) of at most ``most`` documents, chosen by a hash of the id.

    Only the sample's passage features reach the driver: ``most`` documents of at
    most 64 passages each, drawn at random from longer ones.  Rows without id or
    label are left out.
    """
    chosen = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("double").alias("label"))
    chosen = chosen.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(1)):
                table, first = passages(texts)
                rows = [_drawn(table[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                own = [batch.column(k).slice(texts.first, len(texts)) for k in (0, 2)]
                yield pa.record_batch([own[0], pa.array(rows, pa.binary()), own[1]], names=["doc_id", "passages", "label"])

    # The sample is bounded, so it may be sent to where the texts are.
    sample = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(encode, "doc_id long, passages binary, label double")
    rows = sorted(sample.collect())
    model = AttentionModel()
    if rows:
        tables = [np.frombuffer(row.passages, dtype=np.float32).reshape(-1, FEATURES) for row in rows]
        first = np.concatenate([[0], np.cumsum([len(t) for t in tables])])
        model.fit(np.concatenate(tables), first, np.array([row.label for row in rows]))
    return model


def with_score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with the column ``score``, the chance of label 1 of each row's ``text``.

    A null, empty or blank text is scored as one passage without features.
    """

    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [np.zeros(0), *(model.scores(*passages(texts)) for texts in pieces(column))]
            yield pa.array(np.concatenate(found), pa.float64())

    return docs.withColumn("score", F.arrow_udf(judge, "double")(F.col("text").cast("string")))
