"""Builders of small input rows for tests.

All serials, models and readings built here are made up for the tests.
"""

from __future__ import annotations

import json

from diskpulse.schemas import READING_COLUMNS, READINGS_TEXT_SCHEMA

VALID = {
    "date": "2023-04-01T00:00:00.000000",
    "serial_number": "ZA12QCLA",
    "model": "ST8000DM002",
    "failure": "0",
    "vault_id": "1003",
    "s9_power_on_hours": "41230.0",
    "s194_temperature_celsius": "27.0",
}


def reading(**changes) -> tuple:
    """A 32-field text reading: the valid row with some fields changed."""
    fields = dict(VALID)
    fields.update(changes)
    return tuple(fields.get(c, "") for c in READING_COLUMNS)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS_TEXT_SCHEMA)


def raw_message(row: tuple, length: int | None = None) -> str:
    """A reading as a JSON array of strings (optionally cut to ``length``)."""
    values = list(row if length is None else row[:length])
    return json.dumps(values)
