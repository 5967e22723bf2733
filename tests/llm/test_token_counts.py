"""Token counts of prefixes against the tokenizer, which encodes every prefix anew."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from diskpulse.llm.token_counts import longest_prefix, prefix_tokens, tokens_upto


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def counted(spark, texts, tokenizer_file) -> list[list[int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = prefix_tokens(docs, tokenizer_file).orderBy("doc_id").collect()
    assert [row.n_bytes for row in rows] == [len((text or "").encode()) for text in texts]
    return [row.prefix_tokens for row in rows]


def test_every_prefix_has_the_tokens_that_the_tokenizer_gives_it(spark, tokenizer_file, encode):
    blank = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    letters = list("abcdehiknorstuvwlm   \n\t''.,!=-<|>_09ABCéüñ×÷漢字а́😀٣​\x00") + blank
    rng = random.Random(5)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 25))) for _ in range(1500)]
    texts += [
        "we'll they've 're=='ll 'vex I'd rock'n'roll",
        "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa " * 2,
        "=" * 70 + " " * 70 + "x" + "\n" * 9 + "y",
        "a  <|endoftext|>  b<|endoftext|>c<|endoftext|><|endoftext|>!",
        "<|endo<|endoftext|> x <|endoftex",
        "the unbelievable antidisestablishmentarianism of internationalization",
    ]
    for text, counts in zip(texts, counted(spark, texts, tokenizer_file), strict=True):
        assert counts == [len(encode(text[:end])) for end in range(1, len(text) + 1)], text


def test_null_and_empty_texts_have_no_prefixes(spark, tokenizer_file):
    assert counted(spark, [None, "", "a"], tokenizer_file) == [[], [], [1]]


def test_rows_stay_as_they_are(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, "c", 6)], "doc_id long, text string, n_bytes int")
    rows = sorted(prefix_tokens(docs, tokenizer_file).collect(), key=str)
    assert [(r.doc_id, r.n_bytes, r.prefix_tokens) for r in rows] == [(1, 3, [1, 2, 2]), (1, 3, [1, 2, 2]), (None, 1, [1])]
    assert prefix_tokens(docs.limit(0), tokenizer_file).collect() == []


def test_a_very_long_text(spark, tokenizer_file, encode):
    text = "some words, and 12 more; " * 100_000
    assert counted(spark, [text], tokenizer_file)[0][-1] == len(encode(text))


def test_stored_counts_answer_where_to_cut(spark, tokenizer_file, encode):
    texts = ["unbelievably long internationalization, isn't it?", "ab", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    stored = prefix_tokens(docs, tokenizer_file).cache()
    for budget in (0, 1, 4, 100):
        for row in stored.withColumn("cut", longest_prefix(F.col("prefix_tokens"), budget)).collect():
            text = texts[row.doc_id]
            assert row.cut == max(n for n in range(len(text) + 1) if len(encode(text[:n])) <= budget)
    for n in (0, 1, 7, 1000):
        for row in stored.withColumn("n", tokens_upto(F.col("prefix_tokens"), n)).collect():
            assert row.n == len(encode(texts[row.doc_id][:n]))
