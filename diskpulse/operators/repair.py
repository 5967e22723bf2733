"""Readings with a damaged serial number or model, given back to the disk they must come from.

Two texts match if they are equal or one code point apart, white space and the case of
ASCII letters aside.  A reading belongs to a disk if both texts match, the disk is known
in the reading's vault, and it has no reading of its own on that day.  If that is true of
one disk only, the reading is repaired.

Texts one code point apart share a variant: the text itself or the text without one
code point.  So disks are looked up by the variants of their serial number, and the
number of disks compared with a reading doesn't grow with the fleet.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskpulse.functions import day_start_ms
from diskpulse.schemas import CLEAN_EVENT_COLUMNS
from diskpulse.sources.tables import store

DISK = ["model", "serial_number"]
#: All Unicode white space.
WHITE_SPACE = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def plain_text(text: Column) -> Column:
    """The text without white space and with ASCII letters in upper case; null counts as empty."""
    shorter = F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")
    return F.translate(shorter, string.ascii_lowercase, string.ascii_uppercase)


def _variants(text: Column) -> Column:
    """Hashes of the text and of the text without each of its code points."""

    def without(i: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    shorter = F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), without))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.coalesce(shorter, F.array().cast("array<bigint>"))))


def repaired_readings(damaged: DataFrame, clean: DataFrame, folder: str) -> DataFrame:
    """The ``damaged`` readings that can belong to one known disk only, with its model and serial number.

    Both inputs hold typed events; ``clean`` has those of the known disks.  The texts as
    they were come last, as ``damaged_serial_number`` and ``damaged_model``.  Repeated rows are
    repaired alike.  ``folder`` is a new one for tables in between.
    """
    day = day_start_ms(F.col("event_time")).alias("day")
    known = clean.select("vault_id", *DISK).distinct()
    known = store(known.withColumns({"plain_serial": plain_text(F.col("serial_number")), "plain_model": plain_text(F.col("model"))}), f"{folder}/known")
    longest = known.agg(F.max(F.length("plain_serial"))).first()[0] or 0

    # Repeated rows, and those of one disk and day, are looked up once.
    texts = [F.col(c).alias(f"damaged_{c}") for c in DISK]
    asked = damaged.select(*texts, "vault_id", day).distinct()
    asked = asked.withColumns({"asked_serial": plain_text(F.col("damaged_serial_number")), "asked_model": plain_text(F.col("damaged_model"))})
    # Longer texts match no known disk.
    asked = asked.where(F.length("asked_serial") <= longest + 1).withColumn("variant", F.explode(_variants(F.col("asked_serial"))))
    found = asked.join(known.withColumn("variant", F.explode(_variants(F.col("plain_serial")))), ["vault_id", "variant"])
    alike = [F.levenshtein(f"asked_{c}", f"plain_{c}", 1) >= 0 for c in ("serial", "model")]
    asked_for = ["damaged_model", "damaged_serial_number", "vault_id", "day"]
    found = store(found.where(alike[0] & alike[1]).select(*asked_for, *DISK).distinct(), f"{folder}/found")

    # The stored matches are few, so that all clean readings stay where they are.
    present = clean.select(*DISK, day).join(found.select(*DISK, "day").distinct(), [*DISK, "day"], "left_semi").distinct()
    missing = found.join(present, [*DISK, "day"], "left_anti")
    only = missing.groupBy(*asked_for).agg(F.count("*").alias("disks"), *[F.min(c).alias(c) for c in DISK]).where("disks = 1")
    only = store(only.drop("disks"), f"{folder}/repaired")

    rows = damaged.withColumnsRenamed({c: f"damaged_{c}" for c in DISK}).withColumn("day", day)
    same = [rows[c].eqNullSafe(only[c]) for c in asked_for]
    joined = rows.join(only, same[0] & same[1] & same[2] & same[3])
    events = [only[c] if c in DISK else rows[c] for c in CLEAN_EVENT_COLUMNS]
    return joined.select(*events, rows["damaged_serial_number"], rows["damaged_model"])
