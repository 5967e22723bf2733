"""Benchmark items are found whole and edited, and nowhere else."""

from __future__ import annotations

import random

import numpy as np
import pytest

from diskpulse.llm import decontamination
from diskpulse.llm.decontamination import find_benchmark_items


def edit(rng, words, share):
    words = list(words)
    for _ in range(int(share * len(words))):
        at = rng.randrange(len(words))
        kind = rng.randrange(3)
        words[at : at + (kind > 0)] = [f"new{rng.randrange(10**6)}"] * (kind < 2)
    return words


@pytest.mark.parametrize("block", [50_000, 20])
def test_planted_items_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
    rng = random.Random(1)
    weights = [1 / (k + 1) for k in range(5000)]
    prose = lambda n: rng.choices([f"w{k}" for k in range(5000)], weights, k=n)
    items = [prose(rng.randrange(10, 60)) for _ in range(50)]
    docs, truth = [], []
    for i in range(900):
        words, own = prose(rng.randrange(0, 600)), None
        if i % 3:
            own = rng.randrange(50)
            at = rng.randrange(len(words) + 1)
            words[at:at] = items[own] if i % 3 == 1 else edit(rng, items[own], 0.1)
        docs.append((i, " ".join(words).upper() if i % 2 else ", ".join(words), ["x"]))
        truth.append(own)
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string, other array<string>").repartition(4)
    found = {r.doc_id: r.benchmark_items for r in find_benchmark_items(frame, bench).collect()}
    assert all(found[i] == ([] if truth[i] is None else [str(truth[i])]) for i in found if i % 3 < 2)
    edited = [found[i] == [str(truth[i])] for i in found if i % 3 == 2]
    assert sum(edited) >= 0.97 * len(edited)


@pytest.mark.parametrize("length", [8, 9, 11, 13, 14, 15, 20, 27])
def test_recall_at_every_length(length):
    rng = np.random.default_rng(length)
    draw = lambda n: rng.integers(1, 2**63, n, dtype=np.uint64)
    items, texts = [draw(length) for _ in range(500)], []
    for item in items:
        words = item.copy()
        at = rng.choice(length, int(0.15 * length), replace=False)
        words[at] = draw(len(at))
        texts.append(np.concatenate([draw(20), words, draw(20)]))
    tables = decontamination.ItemTables({item.tobytes(): [str(k)] for k, item in enumerate(items)})
    found = tables.find(np.concatenate(texts), np.repeat(np.arange(500), length + 40), 500)
    assert sum(own == [str(k)] for k, own in enumerate(found)) >= 0.99 * 500


def test_short_items_and_texts_without_spaces(spark):
    items = [(1, "What is the capital of Peru?"), (2, "水的化学式是什么？"), (3, "日本で一番高い山は何ですか"), (4, "𠀀𠀁"), (5, "?!")]
    texts = [
        "He asked: what is the capital of Peru",
        "what is the old capital of Peru",
        "问题：水的化学式是什么？答案是水。",
        "はい、日本で一番高い山はどこですか。日本で一番高い山は何かですか",
        "a𠀀𠀁b",
        "𠀀 𠀂𠀁 水的 ?!",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.benchmark_items for r in find_benchmark_items(docs, bench).collect()}
    assert found == {0: ["1"], 1: [], 2: ["2"], 3: ["3"], 4: ["4"], 5: []}


def test_odd_items_and_texts(spark):
    text = "one two three four five six seven eight nine"
    items = [(1, text), (2, text), (None, text + " ten"), (3, None), (4, ""), (5, "one two"), (6, "é" * 9)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, text), (3, text), (4, "a " * 99_999 + text)], "doc_id long, text string")
    found = sorted((r.doc_id, r.benchmark_items) for r in find_benchmark_items(docs, bench).collect())
    held = ["", "1", "2", "5"]
    assert found == [(1, []), (2, []), (3, held), (3, held), (4, held)]
    assert find_benchmark_items(docs.limit(0), bench).count() == 0
    assert find_benchmark_items(docs, bench.limit(0)).where("size(benchmark_items) > 0").count() == 0
