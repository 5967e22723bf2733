"""Filters on raw text keep every row that the typed filters keep."""

from __future__ import annotations

from diskpulse.operators.cleaning import clean_events, in_vaults, may_have_failed
from tests.rows import reading, readings_df


def test_raw_filters_agree_with_typed_ones(spark):
    failures = ["+1", "01", "10", "00", "0", "1", "-1", "", "true"]
    vaults = ["+1000", "1000", "01020", "1021", "999", "", "n/a"]
    raw = readings_df(spark, [reading(failure=f, vault_id=v) for f in failures for v in vaults])
    clean = clean_events(raw)
    failed, watched = clean.where("failure"), clean.where("vault_id between 1000 and 1020")
    assert sorted(failed.collect()) == sorted(clean_events(may_have_failed(raw)).where("failure").collect())
    assert sorted(watched.collect()) == sorted(clean_events(in_vaults(raw, 1000, 1020)).collect())
    assert failed.count() == 5 * 5
