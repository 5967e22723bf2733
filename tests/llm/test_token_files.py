"""Token files: every text comes back as the tokenizer's own ids, in id order."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from diskpulse.llm.text import pieces
from diskpulse.llm.token_files import UnitEncoder, pack, read_token_files, unpack, write_token_files

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Made up for the tests: white space of all kinds, marks, a control string.
PARTS = ["a", "word", "It's", "é", " ", "　", " ", "  ", "\n", "\n\n", "\t", "'", "'s", ",", "...", "7", "…", "<|endoftext|>", "<|", "Ü", "中"]


@pytest.fixture(scope="module")
def tools():
    with open(TOKENIZER_FILE, encoding="utf-8") as file:
        return UnitEncoder(file.read()), Tokenizer.from_file(TOKENIZER_FILE)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.one_of(st.text(), st.lists(st.sampled_from(PARTS)).map("".join)), min_size=1, max_size=6))
def test_units_give_the_tokenizers_ids(tools, texts):
    units, tokenizer = tools
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    found = []
    for piece in pieces(pa.array(texts), most=10):
        ids, sizes = units.encode(piece)
        found += [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == expected


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_packed_ids_come_back(ids):
    values = np.array(ids, dtype=np.uint32)
    assert unpack(*pack(values), len(values)).tolist() == ids


def test_more_values_than_one_or_two_bytes_hold():
    values = np.random.default_rng(1).permutation(np.repeat(np.arange(70_000, dtype=np.uint32), 2))
    assert (unpack(*pack(values), len(values)) == values).all()


def test_files_hold_all_documents_in_order(spark, scratch, tools):
    rows = [(7, "b a"), (3, None), (5, ""), (5, "twice"), (9, "long " * 50_000), (None, "no id"), (-2, "Ünï 中")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, part string").repartition(3)
    write_token_files(docs, f"{scratch}/ids", TOKENIZER_FILE, 2)
    found = sorted(map(tuple, read_token_files(spark, f"{scratch}/ids").collect()), key=lambda r: r[1])
    start, expected = 0, []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tools[1].encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert found == expected


def test_an_empty_table_gives_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", TOKENIZER_FILE, 2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
