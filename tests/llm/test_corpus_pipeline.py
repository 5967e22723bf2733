"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corpus_pipeline import drop_benchmark_texts, drop_near_duplicates, drop_poor_quality, mix_sources, write_tokens

#: Columns of the documents that have the names of columns which stages add.
CLASHING = ["score", "benchmark_items", "row_number", "component_id", "source_size", "target", "repeats", "round", "size", "n_chars"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)

WORDS = ["river", "stone", "light", "under", "green", "house", "walks", "seven", "quiet", "paper"]
ITEM = "which of these twelve planets has the most moons and the fewest rings of all"


def rows(texts, first=0, source="a"):
    return [(first + i, text, "en", source, *[f"{c} {i}" for c in CLASHING]) for i, text in enumerate(texts)]


def prose(rng, n=120):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with tables of good, bad, copied and contaminated documents."""
    rng, folder = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    good = [prose(rng) for _ in range(150)]
    bad = [" ".join(["BUY!!! $$$"] * 60) + f" {i}" for i in range(50)]
    docs = rows(good) + rows(bad, 200) + rows([good[0], f"{good[1]} end", f"{good[2][:300]} {ITEM} {good[3][:300]}"], 300, None)
    docs += rows([None, ""], 400)
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(150)] + [(200 + i, 0, 0) for i in range(50)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept_by(spark, corpus, stage) -> list:
    """What a stage keeps; every row must be one of the documents, unchanged."""
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    found = stage(spark, docs, corpus)
    assert found.columns == docs.columns
    kept = found.collect()
    assert set(kept) <= set(docs.collect())
    assert stage(spark, docs.limit(0), corpus).collect() == []
    return [r.doc_id for r in kept]


def test_poor_documents_go(spark, corpus):
    kept = kept_by(spark, corpus, drop_poor_quality)
    assert set(range(150)) | {300, 301, 302} <= set(kept) and not set(range(200, 250)) & set(kept)


def test_near_copies_go(spark, corpus):
    kept = kept_by(spark, corpus, drop_near_duplicates)
    assert {0, 1, 302} <= set(kept) and not {300, 301} & set(kept) and len(kept) == len(set(kept))


def test_texts_with_benchmark_items_go(spark, corpus):
    kept = kept_by(spark, corpus, drop_benchmark_texts)
    assert 302 not in kept and len(kept) == 204


def test_sources_are_repeated_or_thinned(spark, corpus):
    kept = kept_by(spark, corpus, mix_sources)
    # The null source has weight two, but three documents: it is taken three times.
    assert all(kept.count(doc_id) == 3 for doc_id in (300, 301, 302))
    assert 0 < sum(doc_id < 300 for doc_id in kept) < 202


def test_every_document_is_in_the_token_files(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    found = {r.doc_id: r.n_tokens for r in write_tokens(spark, docs, corpus).collect()}
    assert len(found) == 205 and found[400] == found[401] == 1


def test_all_stages_in_turn(spark, corpus):
    found = {r.doc_id for r in corpus_pipeline.run(spark, corpus).collect()}
    assert len(found) > 50 and not found & {*range(200, 250), 300, 301, 302}


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other, third = ("one two three four five six", "six five four three two one", "seven eight nine ten")
    rows = [(4, text), (4, text), (None, text), (2, text), (None, other), (None, other), (7, third), (7, third), (8, ""), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(2, text), (None, other), (7, third), (8, ""), (9, None)], key=str)


def test_near_copies_are_found_without_large_broadcasts(spark, tmp_path):
    rng = random.Random(2)
    spark.createDataFrame([(i, prose(rng)) for i in range(1000)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    # The documents' keys take more, their ids less.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "3m")
    try:
        assert drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "").count() == 1000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_no_table_that_grows_with_the_documents_is_broadcast(spark, tmp_path):
    rng = random.Random(4)
    texts = [prose(rng) for _ in range(50)]
    rows = [(i, f"{texts[i % 50]} {i % 150}") for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    # Even one row takes more.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1k")
    try:
        found = drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted(r.doc_id for r in found) == list(range(50))
