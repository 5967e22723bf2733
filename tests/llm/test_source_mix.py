"""Source mixing: targets against the stepwise method, draws near them, odd rows."""

from __future__ import annotations

import random

import pytest

from diskpulse.llm.source_mix import cyclic_weights, repeats, water_fill


def stepwise(sizes, weights, epochs):
    """Clamp what is above its limit and share out the rest again, until nothing is."""
    total, clamped = sum(sizes.values()), {}
    while True:
        rest = {s for s in sizes if s not in clamped and weights[s] > 0}
        level = (total - sum(clamped.values())) / max(1e-9, sum(weights[s] for s in rest))
        over = {s for s in rest if level * weights[s] > epochs * sizes[s]}
        if not over:
            return {s: clamped.get(s, level * weights[s] if s in rest else 0.0) for s in sizes}
        clamped |= {s: float(epochs * sizes[s]) for s in over}


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_the_stepwise_method(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([0, 1, 10, 10, 1000, 100_000]) for i in range(15)}
    weights = {s: float(rng.randrange(4)) for s in sizes} | {"s0": 1.0}
    rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight double")
    found = {r.source: r.target for r in water_fill(rows).collect()}
    assert found == pytest.approx(stepwise(sizes, weights, 3))


def test_taken_words_come_near_the_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", None]), "w " * rng.randrange(1, 300), "x") for i in range(600)]
    rows += [(600, "empty", "", "x"), (601, "empty", None, "x"), (None, "a", "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    mixed = repeats(docs, cyclic_weights(docs)).collect()
    again = repeats(docs.repartition(7), cyclic_weights(docs)).collect()
    assert sorted(mixed, key=str) == sorted(again, key=str) and len(mixed) == len(rows)
    for source in ("a", "b", None):
        own = [r for r in mixed if r.source == source]
        assert sum(r.repeats * len(r.text.split()) for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert {0, 1, 2, 3} >= {r.repeats for r in mixed}


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert repeats(docs, cyclic_weights(docs)).count() == 0
