"""Cleaning rules against a plain-Python statement of them, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from diskpulse.operators.cleaning import clean_events
from tests.rows import reading, readings_df

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]{1,6})")
SERIAL = re.compile(r"[A-Z0-9_-]+\n?")
MODEL = re.compile(r"[A-Za-z0-9 _.-]+\n?")
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected(fields: dict):
    """The clean event of one reading, or None, by the rules written out."""
    date = fields["date"]
    m = DATE.fullmatch(date or "")
    if not m:
        return None
    try:
        t = dt.datetime.strptime(date[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    if t.year < 1:
        return None
    t = t.replace(microsecond=int(m.group(1).ljust(6, "0")[:3]) * 1000)
    serial, model = fields["serial_number"], fields["model"]
    if not SERIAL.fullmatch(serial or "") or not MODEL.fullmatch(model or ""):
        return None
    failure, vault, temp = fields["failure"], fields["vault_id"], fields["s194_temperature_celsius"]
    if not INTEGER.fullmatch(failure or "") or not INTEGER.fullmatch(vault or ""):
        return None
    if not DECIMAL.fullmatch(temp or ""):
        return None
    v = int(vault)
    whole = temp.split(".")[0]
    d = int(whole) if whole not in ("", "+", "-") else 0
    if not (-(2**31) <= v < 2**31) or not (-(2**31) <= d < 2**31):
        return None
    return (t, serial, model, int(failure) != 0, v, d)


def field(valid: list[str], alphabet: str):
    return st.one_of(
        st.sampled_from(valid),
        st.text(alphabet=alphabet, max_size=12),
        st.none(),
    )


READINGS = st.fixed_dictionaries(
    {
        "date": field(
            ["2023-04-01T00:00:00.0", "2031-03-05T23:59:59.123456", "2024-02-29T12:00:00.5",
             "2023-02-29T12:00:00.5", "2023-04-01T00:00:00.1234567", "2023-04-01 00:00:00.1"],
            "0123456789-:T. ",
        ),
        "serial_number": field(["ZA12", "ZA12\n", "ZA12\r", "za12", "Z A"], "AZaz09_-\n\r é"),
        "model": field(["ST8000 DM.002", "bad#m", "M\n", "Ü"], "AZaz09 _.-#\n"),
        "failure": field(["0", "1", "-2", "+0", "1.0", "", " 1"], "0123456789+-. "),
        "vault_id": field(["1007", "+1007", "2147483648", "-2147483648", "1O07"], "0123456789+-O"),
        "s194_temperature_celsius": field(
            ["27.0", "27.9", "-0.5", ".5", "27.", "1e3", "99999999999.9"], "0123456789+-.e"
        ),
    }
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(READINGS, min_size=1, max_size=40))
def test_cleaning_matches_the_rules(spark, batch):
    rows = [reading(**fields) for fields in batch]
    got = sorted(
        (tuple(r) for r in clean_events(readings_df(spark, rows)).collect()), key=repr
    )
    want = sorted((e for e in map(expected, batch) if e is not None), key=repr)
    assert got == want
