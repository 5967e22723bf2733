"""Quality classifier, compression bands and URL filter on small made-up rows."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

import pyarrow as pa

from diskpulse.llm import quality_classifier, url_filter
from diskpulse.llm.compression_bands import compression_bands
from diskpulse.llm.text import pieces
from diskpulse.llm.url_filter import Rule


def test_attention_finds_the_bad_passage(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        words = [rng.choice(["river", "stone", "light", "under", "green"]) for _ in range(rng.randrange(50, 900))]
        if i % 2:
            at = rng.randrange(len(words))
            words[at : at + 60] = ["BUY!!!"] * 60
        rows.append((i, " ".join(words), float(1 - i % 2), "x"))
    docs = spark.createDataFrame([*rows, (400, None, None, "x"), (401, "", None, "x")], "doc_id long, text string, label double, score string")
    model = quality_classifier.train(docs.where("doc_id < 300"), docs.select("doc_id", "label"))
    found = {r.doc_id: r.score for r in quality_classifier.with_score(docs.drop("score"), model).collect()}
    assert sum((found[i] >= 0.5) == (i % 2 == 0) for i in range(300, 400)) >= 95
    assert len(found) == 402 and all(0 <= s <= 1 for s in found.values())


def test_passages_of_long_texts_are_no_longer():
    rng = random.Random(4)
    bad = "BUY!!! " * 100
    text = " ".join(rng.choices(["river", "stone", "light"], k=20_000)) + " " + bad
    table, first = quality_classifier.passages(next(pieces(pa.array([text, bad]))))
    assert first.tolist() == [0, 201, 202]
    assert (table[200] == table[201]).all()


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(600))
    texts = [prose, "same line here\n" * 300, "".join(map(chr, rng.choices(range(33, 0x2FFF), k=3000))), "a b", "", None, "x|y # z\n" * 2 + "é ü"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in compression_bands(docs).collect()}
    assert [found[i].kept for i in range(7)] == [True, False, False, False, False, False, False]
    for key, text in enumerate(texts):
        words, seen, repeated, covered = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0, set()
        for line in (text or "").split("\n"):
            repeated += line in seen and bool(line.strip("\x20\t\r\x0b\x0c"))
            seen.add(line)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        for i, window in enumerate(windows):
            covered |= set(range(i, i + 5)) if times[window] > 1 else set()
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), repeated, len(covered))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")


def test_a_chunk_of_encoded_data_fails_a_long_text(spark):
    rng = random.Random(3)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(4000))
    # Made-up data in base64, in the middle and at the end, shorter than a chunk and a half.
    data = base64.b64encode(rng.randbytes(4500)).decode()
    texts = [prose, prose[:9000] + data + prose[9000:], prose + data]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.kept for r in compression_bands(docs).collect()} == {0: True, 1: False, 2: False}


def test_rules_and_model(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/")]
    urls = ["https://A.org/1?q", "http://bad.org/x/2#f", "http://www.bad.org/y", "http://notbad.org", None, "no url", "http://shop.test/casino"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = [("news.test", f"/story/{i}", "allow") for i in range(50)] + [("shop.test", f"/casino/{i}", "block") for i in range(50)]
    model = url_filter.train(spark.createDataFrame(labelled, "host string, path string, verdict string"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, model).collect()}
    assert found[0] == ("a.org", "/1", "org/", "allow") and found[1] == ("bad.org", "/x/2", "bad.org/x/", "block")
    assert found[2][2:] == ("org/", "allow") and found[3][1:3] == ("", None)
    assert found[4][:3] == found[5][:3] == ("", "", None) and found[6][3] == "block"
    empty = url_filter.train(spark.createDataFrame([], "host string, path string, verdict string"))
    assert url_filter.judge_urls(pages.limit(0), rules, empty).count() == 0
