"""One typed row for each disk and day, with all S.M.A.R.T. attributes.

Rows of several batches fold into one by the same rule as messages do: the latest reading
of the day gives the values, and any reading can report the failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskpulse.operators.cleaning import clean_events
from diskpulse.schemas import ATTRIBUTES, RAW_FIELD_POSITIONS, READING_COLUMNS
from diskpulse.sources.messages import raw_fields

KEY = ["day", "model", "serial_number"]
#: An optional sign, digits and an optional decimal fraction.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _number(text: Column) -> Column:
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def message_rows(messages: DataFrame) -> DataFrame:
    """A row for each raw message that cleaning keeps: its day, disk, ``failure`` and ``latest`` values.

    ``latest`` starts with the event time and the message's place in the topic, so that the greater is the later.
    """
    place = ["msg_time", "msg_id"]
    texts = {f"{a}_text": READING_COLUMNS.index(a) for a in ATTRIBUTES}
    raw = raw_fields(messages, keep=place, positions=RAW_FIELD_POSITIONS | texts).where("readable")
    clean = clean_events(raw, keep=[*place, *texts])
    numbers = [_number(F.col(f"{a}_text")).alias(a) for a in ATTRIBUTES]
    latest = F.struct("event_time", *place, "vault_id", *numbers).alias("latest")
    return clean.select(F.to_date("event_time").alias("day"), "model", "serial_number", "failure", latest)


def fold_rows(rows: DataFrame) -> DataFrame:
    """One row for each disk and day."""
    return rows.groupBy(*KEY).agg(F.bool_or("failure").alias("failure"), F.max("latest").alias("latest"))


def typed_history(rows: DataFrame) -> DataFrame:
    """The columns of the history table, from folded rows."""
    return rows.select(*KEY, "latest.vault_id", "failure", *[f"latest.{a}" for a in ATTRIBUTES])
