"""Near duplicates equal a comparison of all pairs, on small and odd tables."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from diskpulse.llm.groups import components
from diskpulse.llm.near_duplicates import _families, _own_blocks, _pointers, _unconnected_blocks, near_duplicates


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(rows, percent):
    sets = {key: shingles(text) for key, text in rows}
    root = {key: key for key in sets}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {key: (len(sets[key]), top(key)) for key in sets}


def changed(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("percent", [80, 85])
def test_equals_all_pairs(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(3000)]
    common = rng.choices(vocabulary, k=60)
    rows = []
    for _ in range(60):
        base = rng.choices(vocabulary, k=rng.randrange(30, 400))
        for _ in range(rng.randrange(1, 6)):
            words = changed(rng, base, rng.randrange(0, 5)) + common * rng.randrange(2)
            rows.append(" ".join(words) if rng.random() < 0.7 else "\n".join(words).upper())
    base = rng.choices(vocabulary, k=200)
    rows += [" ".join(changed(rng, base, rng.randrange(0, 12))) for _ in range(400)]
    rows += [None, "", " \n ", "one two", "One\ttwo", "one two three", "a b c d e", "a b c d e", "x " * 5000, "x " * 7]
    rng.shuffle(rows)
    rows = list(enumerate(rows, start=-5))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_shingles int").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, percent).collect()}
    assert found == brute_force(rows, percent)


@pytest.mark.parametrize("edits", [6, 16])
def test_large_families_are_compared_in_blocks(spark, monkeypatch, edits):
    monkeypatch.setattr("diskpulse.llm.near_duplicates.BLOCK_DOCUMENTS", 20)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(changed(rng, base, rng.randrange(0, edits)))) for i in range(150)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 85)


def test_work_grows_with_a_family_not_with_its_square(spark):
    def places(n, outside):
        family = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(0).alias("family"), F.lit(100).alias("n_shingles"))
        family = family.withColumn("blocks", F.lit(n // 1000).cast("long"))
        roots = spark.range(1, n - outside).select("id", F.lit(0).cast("long").alias("root"))
        return _own_blocks(family).count(), _unconnected_blocks(family, roots).count()

    assert places(100_000, 0)[0] < 110_000 and places(100_000, 0)[1] == 0
    # Ten documents that no link has reached meet all others, each of which is sent once.
    assert 100_000 <= places(100_000, 10)[1] <= 101_000


def test_copies_stay_together_in_a_bucket_led_by_another_text(spark, scratch):
    # The two copies come last in the order that picks the first of a bucket.
    one, two, *others = [r.id for r in spark.range(20).orderBy(F.xxhash64("id").desc()).collect()]
    values = {i: bytes([i + 1]) * 64 for i in others} | dict.fromkeys((one, two), bytes(64))
    rows = [(i, 100, [7], [7], agree) for i, agree in values.items()]
    sketches = spark.createDataFrame(rows, "doc_id long, n_shingles long, first array<long>, second array<long>, agree binary")
    assert [tuple(r) for r in _families(sketches, 85, scratch).collect()] == [(max(one, two), min(one, two))]


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(0, None), (4, 4), (4, 4), (9, 4)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_keys_of_documents_are_not_sent_to_every_task(spark):
    # Few documents, which Spark would broadcast, have many keys.
    sketches = spark.range(50).select(F.col("id").alias("doc_id"), F.expr("sequence(0L, 9L)").alias("first"), F.expr("sequence(0L, 9L)").alias("second"))
    pointers = _pointers(sketches)
    assert pointers.count() == 49 * 100
    assert "BroadcastExchange" not in pointers._jdf.queryExecution().executedPlan().toString()
