"""Validation and typing of raw readings.

A raw reading is a row of text fields (from a CSV file, a table of text columns
or a decoded JSON-array message).  Cleaning keeps a reading when

* ``date`` is ``yyyy-MM-ddTHH:mm:ss.f`` with 1 to 6 fraction digits and a real
  calendar time, read as UTC;
* ``serial_number`` and ``model`` match the identifier patterns;
* ``failure`` and ``vault_id`` are decimal integers (the vault within 32 bits)
  and ``s194_temperature_celsius`` is a finite decimal number,

and types it into a clean event: the time cut to milliseconds, the failure flag
(any non-zero integer is a failure), the vault number and the temperature in
whole degrees, truncated toward zero.  Repeated rows are kept; nothing here
shuffles, so cleaning is a narrow, map-only stage that fuses with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskpulse.functions import (
    day_start_ms,
    failure_flag,
    is_present,
    parse_reading_time,
    temperature_degrees,
    to_millis_precision,
    valid_model,
    valid_serial_number,
    vault_number,
)
from diskpulse.schemas import CHECKED_FIELDS, CLEAN_EVENT_COLUMNS


def checked_fields(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The six fields the checks read, as text, plus any ``keep`` columns."""
    return raw.select(*keep, *CHECKED_FIELDS)


def keep_valid_timestamps(raw: DataFrame) -> DataFrame:
    """Rows whose ``date`` is a well-formed timestamp with a fractional second."""
    return raw.where(parse_reading_time(F.col("date")).isNotNull())


def keep_valid_identifiers(raw: DataFrame) -> DataFrame:
    """Rows whose serial number and model match the identifier patterns."""
    return raw.where(
        valid_serial_number(F.col("serial_number")) & valid_model(F.col("model"))
    )


def keep_required_fields(raw: DataFrame) -> DataFrame:
    """Rows that carry a failure flag, a vault and a temperature (non-empty)."""
    return raw.where(
        is_present(F.col("failure"))
        & is_present(F.col("vault_id"))
        & is_present(F.col("s194_temperature_celsius"))
    )


def may_have_failed(raw: DataFrame) -> DataFrame:
    """Rows whose failure text can be a failure; few are, so this goes before all parsing.

    The comparison reaches the scan, which skips row groups without failures.
    """
    return raw.where((F.col("failure") != "0") & F.col("failure").rlike("[1-9]"))


def in_vaults(raw: DataFrame, low: int, high: int) -> DataFrame:
    """Rows of the vaults from ``low`` to ``high``, by the vault's text alone."""
    return raw.where(vault_number(F.col("vault_id")).between(low, high))


def clean_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate and type raw readings into clean events.

    ``raw`` needs the text columns ``date``, ``serial_number``, ``model``,
    ``failure``, ``vault_id`` and ``s194_temperature_celsius``; ``keep`` names
    extra columns (such as a message id) to carry through unchanged.
    """
    return typed_events(raw, keep).where(valid_serial_number(F.col("serial_number")) & valid_model(F.col("model")))


def damaged_events(raw: DataFrame) -> DataFrame:
    """Readings that :func:`clean_events` drops for their serial number or model alone, typed."""
    sound = valid_serial_number(F.col("serial_number")) & valid_model(F.col("model"))
    return typed_events(raw).where(~F.coalesce(sound, F.lit(False)))


def typed_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed readings whose fields are all valid, but for the serial number and model, which aren't checked."""
    fields = F.struct(
        *[F.col(c) for c in keep],
        to_millis_precision(parse_reading_time(F.col("date"))).alias("event_time"),
        F.col("serial_number"),
        F.col("model"),
        failure_flag(F.col("failure")).alias("failure"),
        vault_number(F.col("vault_id")).alias("vault_id"),
        temperature_degrees(F.col("s194_temperature_celsius")).alias(
            "s194_temperature_celsius"
        ),
    )
    # The typed fields come out of a one-element ``inline`` so the filter below
    # reads them: a filter over a plain projection would be pushed beneath it
    # with every parse inlined, running each regex and date parse twice.
    typed = raw.select(F.inline(F.array(fields)))
    return typed.where(
        F.col("event_time").isNotNull()
        & F.col("failure").isNotNull()
        & F.col("vault_id").isNotNull()
        & F.col("s194_temperature_celsius").isNotNull()
    ).select(*keep, *CLEAN_EVENT_COLUMNS)


def broken_fields() -> Column:
    """Names of a raw reading's fields for which :func:`clean_events` drops it, in their order."""
    sound = {
        "date": parse_reading_time(F.col("date")).isNotNull(),
        "serial_number": valid_serial_number(F.col("serial_number")),
        "model": valid_model(F.col("model")),
        "failure": failure_flag(F.col("failure")).isNotNull(),
        "vault_id": vault_number(F.col("vault_id")).isNotNull(),
        "s194_temperature_celsius": temperature_degrees(F.col("s194_temperature_celsius")).isNotNull(),
    }
    names = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in sound.items()]
    return F.array_compact(F.array(*names))


def first_day(clean: DataFrame) -> int | None:
    """The UTC midnight (epoch ms) before the earliest clean reading; None without any."""
    return clean.agg(F.min(day_start_ms(F.col("event_time"))).alias("day")).first().day
