"""Message encodings of readings, clean events and query results.

Topics carry one JSON document per message in a ``value`` text column:

* raw readings: a JSON **array** of the reading's text fields;
* clean events: a JSON **object** with ``timestamp`` (epoch ms),
  ``serial_number``, ``model``, ``failure``, ``vault_id`` and
  ``s194_temperature_celsius``;
* results: positional JSON arrays, ``[ts, vault_id, count, mean, stddev]`` for
  temperature statistics and ``[ts, [[vault_id, failures, [[model, serial],
  ...]], ...]]`` for rankings.

Decoding uses Spark's VARIANT type: one parse, and the JSON kind of every element
is known.  A message must be one JSON document and nothing else.  Encoding uses
``to_json``; mixed-type positional arrays are built from VARIANT elements.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskpulse.schemas import RAW_FIELD_POSITIONS, RAW_MIN_FIELDS, READING_COLUMNS

# JSON number kinds as reported by schema_of_variant.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("FLOAT", "DOUBLE")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def _is_integer(kind: Column) -> Column:
    # JSON integers parse to integer kinds; an integral-looking float such as
    # 1007.0 parses to a DECIMAL and is not an integer.
    return kind.isin(*_INTEGER_KINDS)


def _document(value: Column) -> Column:
    """The JSON document that a text consists of, as a VARIANT; null if it is anything else.

    The parser stops at a document's end whatever follows it.  As the first of two
    elements, the document must be followed by the second, a checksum of the text, which
    no text can bring along itself.
    """
    checksum = F.xxhash64(value)
    pair = F.concat(F.lit("["), value, F.lit(","), checksum.cast("string"), F.lit("]"))
    parts = F.try_parse_json(pair).try_cast("array<variant>")

    def first(p: Column) -> Column:
        return F.when((F.size(p) == 2) & (F.get(p, 1).try_cast("bigint") == checksum), F.get(p, 0))

    return F.get(F.transform(F.array(parts), first), 0)


def _parsed(messages: DataFrame, keep: Sequence[str], document: Column) -> DataFrame:
    """``keep`` and the parsed document ``_doc``.

    It leaves a one-element ``inline``, so that what reads it doesn't parse again.
    """
    return messages.select(F.inline(F.array(F.struct(*[F.col(c) for c in keep], document.alias("_doc")))))


def _elements(document: Column) -> Column:
    """The elements of a JSON array; null for other kinds."""
    return document.try_cast("array<variant>")


# --------------------------------------------------------------------------
# Raw readings as JSON arrays of strings
# --------------------------------------------------------------------------


def encode_raw_reading(columns: Sequence[str] = READING_COLUMNS) -> Column:
    """JSON array of a reading's fields up to its last non-null one.

    Nulls before the last non-null field become empty strings, so decoding
    gives back every field exactly (case, white space and Unicode included).
    """
    last = F.greatest(
        *[F.when(F.col(c).isNotNull(), F.lit(i + 1)) for i, c in enumerate(columns)]
    )
    fields = F.array(*[F.coalesce(F.col(c), F.lit("")) for c in columns])
    return F.to_json(F.slice(fields, F.lit(1), last))


#: A bare number after any run of strings and other text.
_BARE_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*)'


def valid_raw_elements(elements: Column) -> Column:
    """At least 26 elements, each a string or a bare number."""
    kinds_ok = F.forall(
        elements, lambda e: (_kind(e) == F.lit("STRING")) | _is_number(_kind(e))
    )
    return (F.size(elements) >= RAW_MIN_FIELDS) & kinds_ok


def decode_raw_messages(messages: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """Name the positions the queries use; drop messages that are not valid.

    Returns ``keep`` columns plus ``date``, ``serial_number``, ``model``,
    ``failure``, ``vault_id``, ``s9_power_on_hours`` and
    ``s194_temperature_celsius`` as unchanged text.  A bare number is read as it is
    written: such rare messages are read a second time with their numbers quoted.
    """
    return raw_fields(messages, keep).where("readable").drop("readable")


def raw_fields(
    messages: DataFrame, keep: Sequence[str] = ("msg_id",), positions: Mapping[str, int] = RAW_FIELD_POSITIONS
) -> DataFrame:
    """The fields of :func:`decode_raw_messages` for every message, and whether it is ``readable``.

    ``positions`` names other fields to read, null where a message ends before them.
    """
    both = F.struct(_elements(_document(F.col("value"))).alias("elements"), F.col("value").alias("text"))
    parsed = _parsed(messages, keep, both).select(*keep, "_doc.elements", "_doc.text")

    def field(position: int) -> Column:
        own = F.get(F.col("elements"), position)
        quoted = F.from_json(F.regexp_replace("text", _BARE_NUMBER, '$1"$2"'), "array<string>")
        return F.when(_kind(own) == "STRING", own.cast("string")).otherwise(F.get(quoted, position))

    return parsed.select(
        *keep,
        F.coalesce(valid_raw_elements(F.col("elements")), F.lit(False)).alias("readable"),
        *[field(position).alias(name) for name, position in positions.items()],
    )


# --------------------------------------------------------------------------
# Clean events as JSON objects
# --------------------------------------------------------------------------

CLEAN_EVENT_KEYS = [
    "timestamp",
    "serial_number",
    "model",
    "failure",
    "vault_id",
    "s194_temperature_celsius",
]


#: A timestamp counts microseconds in 64 bits.
_LAST_MS = (2**63 - 1) // 1000


def encode_clean_event() -> Column:
    """JSON object of a clean event; the time as epoch milliseconds."""
    return F.to_json(
        F.struct(
            F.unix_millis("event_time").alias("timestamp"),
            F.col("serial_number"),
            F.col("model"),
            F.col("failure"),
            F.col("vault_id"),
            F.col("s194_temperature_celsius"),
        )
    )


def decode_clean_messages(messages: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """Typed clean events from JSON objects, without validating them again.

    A message is dropped when it does not parse or one of the six keys is
    missing or of the wrong JSON kind (integers for ``timestamp``, ``vault_id``
    and the temperature, strings for the identifiers, a boolean for
    ``failure``), or when its time is beyond what a timestamp holds.  Extra keys are
    ignored.
    """
    parsed = _parsed(messages, keep, _document(F.col("value")))
    v = F.col("_doc")

    def item(key: str, kind: str) -> Column:
        return F.try_variant_get(v, f"$.{key}", kind)

    def kind_of(key: str) -> Column:
        return _kind(F.try_variant_get(v, f"$.{key}", "variant"))

    decoded = parsed.select(
        *keep,
        F.when(
            _is_integer(kind_of("timestamp")) & item("timestamp", "bigint").between(-_LAST_MS, _LAST_MS),
            item("timestamp", "bigint"),
        ).alias("_ms"),
        F.when(kind_of("serial_number") == "STRING", item("serial_number", "string")).alias(
            "serial_number"
        ),
        F.when(kind_of("model") == "STRING", item("model", "string")).alias("model"),
        F.when(kind_of("failure") == "BOOLEAN", item("failure", "boolean")).alias("failure"),
        F.when(_is_integer(kind_of("vault_id")), item("vault_id", "int")).alias("vault_id"),
        F.when(
            _is_integer(kind_of("s194_temperature_celsius")),
            item("s194_temperature_celsius", "int"),
        ).alias("s194_temperature_celsius"),
    )
    complete = F.lit(True)
    for c in ["_ms", "serial_number", "model", "failure", "vault_id", "s194_temperature_celsius"]:
        complete = complete & F.col(c).isNotNull()
    return decoded.where(complete).select(
        *keep,
        F.timestamp_millis("_ms").alias("event_time"),
        "serial_number",
        "model",
        "failure",
        "vault_id",
        "s194_temperature_celsius",
    )


# --------------------------------------------------------------------------
# Query results as positional JSON arrays
# --------------------------------------------------------------------------


def encode_temperature_result() -> Column:
    """``[ts, vault_id, count, mean_s194, stddev_s194]``; NaN as ``"NaN"``."""
    return F.to_json(
        F.array(
            *[
                F.col(c).cast("variant")
                for c in ["ts", "vault_id", "count", "mean_s194", "stddev_s194"]
            ]
        )
    )


def encode_ranking_result() -> Column:
    """``[ts, [[vault_id, failures, [[model, serial], ...]], ...]]``."""
    entries = F.transform(
        "ranking",
        lambda e: F.array(
            e["vault_id"].cast("variant"),
            e["failures"].cast("variant"),
            F.transform(e["disks"], lambda d: F.array(d["model"], d["serial_number"])).cast(
                "variant"
            ),
        ),
    )
    return F.to_json(F.array(F.col("ts").cast("variant"), entries.cast("variant")))


#: A bare NaN, which is no JSON; outside strings, where results of numbers have none.
_BARE_NAN = r'(?<!")\bNaN\b(?!")'


def _integer(value: Column, kind: str) -> Column:
    return F.when(_is_integer(_kind(value)), value.try_cast(kind))


def _text(value: Column) -> Column:
    return F.when(_kind(value) == "STRING", value.cast("string"))


def _number(value: Column) -> Column:
    """A number, or NaN, bare or as the text that :func:`encode_temperature_result` writes."""
    nan = F.when(_text(value) == "NaN", F.lit(float("nan")))
    return F.when(_is_number(_kind(value)), value.try_cast("double")).otherwise(nan)


def decode_temperature_results(messages: DataFrame, keep: Sequence[str] = ("topic",)) -> DataFrame:
    """Five-element temperature results of the right kinds; others are dropped."""
    document = _elements(_document(F.regexp_replace("value", _BARE_NAN, '"NaN"')))
    parsed = _parsed(messages, keep, document).where(F.size("_doc") == 5)
    part = [F.get("_doc", i) for i in range(5)]
    typed = parsed.select(
        *keep,
        _integer(part[0], "bigint").alias("ts"),
        _integer(part[1], "int").alias("vault_id"),
        _integer(part[2], "bigint").alias("count"),
        _number(part[3]).alias("mean_s194"),
        _number(part[4]).alias("stddev_s194"),
    )
    return typed.dropna(subset=["ts", "vault_id", "count"]).where("mean_s194 is not null and stddev_s194 is not null")


def decode_ranking_results(messages: DataFrame, keep: Sequence[str] = ("topic",)) -> DataFrame:
    """Ranking results as ``ts`` and a typed ``ranking`` array; others are dropped.

    Every level must have the right length and kinds.  Disk order is kept.
    """

    def disk(value: Column) -> Column:
        pair = _elements(value)
        typed = F.struct(_text(F.get(pair, 0)).alias("model"), _text(F.get(pair, 1)).alias("serial_number"))
        return F.when((F.size(pair) == 2) & typed["model"].isNotNull() & typed["serial_number"].isNotNull(), typed)

    def entry(value: Column) -> Column:
        parts = _elements(value)
        return F.when(
            F.size(parts) == 3,
            F.struct(
                _integer(F.get(parts, 0), "int").alias("vault_id"),
                _integer(F.get(parts, 1), "bigint").alias("failures"),
                F.transform(_elements(F.get(parts, 2)), disk).alias("disks"),
            ),
        )

    parsed = _parsed(messages, keep, _elements(_document(F.col("value")))).where(F.size("_doc") == 2)
    typed = parsed.select(
        *keep, _integer(F.get("_doc", 0), "bigint").alias("ts"), F.transform(_elements(F.get("_doc", 1)), entry).alias("ranking")
    )
    whole = F.forall(
        "ranking",
        lambda e: e["vault_id"].isNotNull() & e["failures"].isNotNull() & F.forall(e["disks"], lambda d: d.isNotNull()),
    )
    return typed.where(F.col("ts").isNotNull() & whole)
