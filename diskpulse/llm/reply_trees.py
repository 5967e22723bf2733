"""Chat training text from reply trees: one conversation for each path from root to leaf."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskpulse.session import checkpoint_root

ROLE_TRAINED = "assistant"
#: Stands for a null conversation id in joins.
NO_CONVERSATION = -(1 << 63)
FORMAT_SCHEMA = "conv_id long, leaf_id long, formatted string, loss_starts array<long>, loss_ends array<long>"

#: Beginnings of strings that chat templates and tokenizers treat as control marks.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|<|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|<|/?INST\])")
_CLOSING = re.compile(r"\|(\\*)>")
_CLOSING_ESCAPED = re.compile(r"\|\\(\\*)>")
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break every control mark in a text with a backslash; what has backslashes gets one more."""
    return _CLOSING.sub(r"|\\\1>", _CONTROL.sub(r"\1\\\2", text))


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1\2", _CLOSING_ESCAPED.sub(r"|\1>", text))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans, in code points, that count in the loss.

    ``turns`` are role and text.  The loss covers each assistant text alone, without
    the marks around it.
    """
    parts, spans, upto = [], [], 0
    for role, text in turns:
        head, body = f"<|{escape(role)}|>\n", escape(text)
        if role == ROLE_TRAINED:
            spans.append((upto + len(head), upto + len(head) + len(body)))
        parts += [head, body, "<|end|>\n"]
        upto += len(head) + len(body) + len(parts[-1])
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message on the path to every leaf: conv_id, leaf_id, message_id and hops up from the leaf.

    ``messages`` has conv_id, message_id and parent_id.  Message ids are unique in
    their conversation, and a reply's is larger than its parent's; a parent that is
    missing or breaks this is none.  Each round joins the paths found so far with
    jumps twice as long as before, so a path of n messages takes log n rounds.
    """
    checkpoint_root(messages.sparkSession)
    ids = messages.select("conv_id", "message_id")
    links = messages.where("parent_id < message_id").select("conv_id", "message_id", F.col("parent_id").alias("up"))
    jumps = links.join(ids.withColumnRenamed("message_id", "up"), ["conv_id", "up"])
    jumps = jumps.select("conv_id", "message_id", "up").checkpoint()
    answered = jumps.select("conv_id", F.col("up").alias("message_id")).distinct()
    paths = ids.join(answered, ["conv_id", "message_id"], "left_anti")
    paths = paths.select("conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("hops"))
    length = 1
    while not jumps.isEmpty():
        further = paths.join(jumps, ["conv_id", "message_id"])
        further = further.select("conv_id", "leaf_id", F.col("up").alias("message_id"), F.col("hops") + length)
        paths = paths.union(further).checkpoint()
        second = jumps.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("top"))
        jumps = jumps.join(second, ["conv_id", "up"]).select("conv_id", "message_id", F.col("top").alias("up")).checkpoint()
        length *= 2
    return paths


def format_conversations(messages: DataFrame, most: int | None = None) -> DataFrame:
    """Format the ``most`` best paths of each conversation, or all of them.

    ``messages`` has conv_id, message_id, parent_id, role, text and score.  Paths are
    ranked by the sum of their messages' scores, then by leaf id; null scores count
    as 0, null roles and texts as empty, and a null conv_id is a conversation of its
    own.  Returns conv_id, leaf_id, the formatted text and where the parts start and
    end that count in the loss.
    """
    messages = messages.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_CONVERSATION)).alias("conv_id"),
        "message_id",
        "parent_id",
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    paths = reply_paths(messages)
    if most is not None:
        totals = paths.join(messages.select("conv_id", "message_id", "score"), ["conv_id", "message_id"])
        totals = totals.groupBy("conv_id", "leaf_id").agg(F.sum("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf_id"))
        best = totals.withColumn("rank", rank).where(F.col("rank") <= most).select("conv_id", "leaf_id")
        paths = paths.join(best, ["conv_id", "leaf_id"])
    turns = F.sort_array(F.collect_list(F.struct((-F.col("hops")).alias("place"), "role", "text"))).alias("turns")
    whole = paths.join(messages, ["conv_id", "message_id"]).groupBy("conv_id", "leaf_id").agg(turns)

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in own]) for own in batch.column(2).to_pylist()]
            columns = [
                batch.column(0),
                batch.column(1),
                pa.array([text for text, _ in done], pa.string()),
                *(pa.array([[span[k] for span in spans] for _, spans in done], pa.list_(pa.int64())) for k in (0, 1)),
            ]
            yield pa.record_batch(columns, names=["conv_id", "leaf_id", "formatted", "loss_starts", "loss_ends"])

    formatted = whole.mapInArrow(form, FORMAT_SCHEMA)
    return formatted.withColumn("conv_id", F.nullif("conv_id", F.lit(NO_CONVERSATION)))


def threads(turns: DataFrame) -> DataFrame:
    """Messages of conversations kept as rows (conv_id, turn, role, text), each a reply to the one before.

    Rows are in order of turn, null first; rows of the same turn follow each other by
    role and text.  A null conv_id is a conversation like any other.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    placed = turns.select("conv_id", place.alias("message_id"), "role", "text")
    return placed.withColumns({"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)})
