"""Reply trees: all paths and the best ones, and texts that come back from the template."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from diskpulse.llm.reply_trees import format_conversations, format_turns, parse_turns, reply_paths, threads, unescape

#: Made up for the tests: control marks, whole and in parts.
PARTS = ["<", "|", ">", "\\", "<|", "|>", "<|end|>\n", "</s>", "[INST]", "[/INST]", "s>", "<<SYS>>", "a", "\n"]
TEXT = st.one_of(st.text(), st.lists(st.sampled_from(PARTS)).map("".join))
SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), TEXT), TEXT)))
def test_turns_and_loss_text_come_back(turns):
    formatted, spans = format_turns(turns)
    assert parse_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]
    texts = [formatted[a:b] for a, b in spans]
    assert not any(mark in text for text in texts for mark in ("</s>", "[INST]", "[/INST]", "<|", "|>"))


def test_paths_of_a_tree(spark):
    #      1 - 2 - 4 - 5        in conversation 1; 3 also answers 1
    #      1 - 2                in conversation 2, whose 3 has a parent that is missing
    rows = [(1, 1, None), (1, 2, 1), (1, 3, 1), (1, 4, 2), (1, 5, 4), (2, 1, 1), (2, 2, 1), (2, 3, 0)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long")
    found = {}
    for row in sorted(reply_paths(messages).collect(), key=lambda r: -r.hops):
        found.setdefault((row.conv_id, row.leaf_id), []).append(row.message_id)
    assert found == {(1, 5): [1, 2, 4, 5], (1, 3): [1, 3], (2, 2): [1, 2], (2, 3): [3]}


def test_best_paths_first(spark):
    rows = [(1, 1, None, "user", "q", None), (1, 2, 1, "assistant", "poor", 1.0), (1, 3, 1, "assistant", "good", 2.0)]
    rows += [(1, 4, 1, "assistant", "tie", 2.0), (None, 1, None, None, None, None)]
    messages = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: parse_turns(r.formatted) for r in format_conversations(messages, most=1).collect()}
    assert found == {1: [("user", "q"), ("assistant", "good")], None: [("", "")]}
    assert format_conversations(messages).count() == 4
    assert format_conversations(messages.limit(0)).count() == 0


def test_rows_of_turns_become_one_thread(spark):
    rows = [(1, t, "user", f"t{t:03}") for t in range(100)] + [(1, 5, "assistant", "same turn"), (1, None, "system", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    (row,) = format_conversations(threads(turns)).collect()
    texts = [text for _, text in parse_turns(row.formatted)]
    assert texts == ["first", *[f"t{t:03}" for t in range(5)], "same turn", *[f"t{t:03}" for t in range(5, 100)]]
