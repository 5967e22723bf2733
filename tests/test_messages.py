"""Message encodings: decoding rules and exact round trips."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from diskpulse.operators import publishing
from diskpulse.plans import messages as plans
from diskpulse.schemas import READING_COLUMNS
from diskpulse.sources import messages as codec
from tests.rows import reading, readings_df


def decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id bigint, value string")
    return {r.msg_id: r for r in codec.decode_raw_messages(df).collect()}


def test_raw_message_positions_and_kinds(spark):
    row = list(reading())
    ok = json.dumps(row)
    with_number = json.dumps(row[:3] + [0, 1007] + row[5:])
    short = json.dumps(row[:25])
    with_bool = json.dumps(row[:3] + [True] + row[4:])
    with_null = json.dumps(row[:5] + [None] + row[6:])
    got = decode(spark, [ok, with_number, short, with_bool, with_null, "[1,", None, '{"a": 1}', ""])
    assert sorted(got) == [0, 1]
    assert got[0].date == row[0] and got[0].s194_temperature_celsius == "27.0"
    assert got[0].s9_power_on_hours == "41230.0"
    assert (got[1].failure, got[1].vault_id) == ("0", "1007")


def test_raw_round_trip_keeps_odd_text(spark):
    # Made-up fields holding line breaks, quotes, backslashes and non-ASCII text.
    odd = reading(serial_number='A"B\\C\nD', model="Modèle, 東京\r", s9_power_on_hours=None)
    short = tuple(list(reading())[:20] + [None] * 12)
    trailing_nulls = tuple(list(reading())[:27] + [None] * 5)
    df = readings_df(spark, [odd, short, trailing_nulls])
    encoded = df.select(codec.encode_raw_reading(READING_COLUMNS).alias("value"))
    values = [json.loads(r.value) for r in encoded.collect()]
    assert values[0][1] == 'A"B\\C\nD' and values[0][2] == "Modèle, 東京\r"
    assert values[0][12] == "" and len(values[0]) == 32
    assert len(values[1]) == 20 and len(values[2]) == 27
    back = codec.decode_raw_messages(encoded, keep=()).collect()
    assert len(back) == 2
    assert back[0].serial_number == odd[1] and back[0].model == odd[2]


def test_raw_json_roundtrip_job_returns_fields_unchanged(spark, odd_dir):
    got = plans.raw_json_roundtrip(spark, odd_dir)
    source = spark.read.parquet(f"{odd_dir}/smart_readings.parquet")
    last = F.greatest(*[F.when(F.col(c).isNotNull(), F.lit(i + 1)) for i, c in enumerate(READING_COLUMNS)])
    kept = source.where(last >= 26)
    fields = ["date", "serial_number", "model", "failure", "vault_id", "s9_power_on_hours",
              "s194_temperature_celsius"]
    expected = kept.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in fields])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_replay_keeps_only_valid_dates(spark, odd_dir):
    replayed = plans.replay_readings(spark, odd_dir)
    source = spark.read.parquet(f"{odd_dir}/smart_readings.parquet")
    from diskpulse.operators.cleaning import keep_valid_timestamps

    assert replayed.count() == keep_valid_timestamps(source).count()
    first = json.loads(replayed.first().value)
    assert isinstance(first, list) and all(isinstance(v, str) for v in first)


def test_clean_messages_reject_wrong_kinds(spark):
    good = {"timestamp": 1680307200000, "serial_number": "A", "model": "M", "failure": False,
            "vault_id": 1003, "s194_temperature_celsius": 27, "__extra": {"x": 1}}
    variants = [good]
    for key, bad in [("serial_number", 12), ("failure", "true"), ("vault_id", "1003"),
                     ("timestamp", "x"), ("s194_temperature_celsius", None), ("model", None),
                     ("vault_id", 1003.0), ("timestamp", 1680307200000.5)]:
        v = dict(good)
        v[key] = bad
        variants.append(v)
    missing = dict(good)
    del missing["vault_id"]
    values = [json.dumps(v) for v in variants + [missing]] + ["{", "[1]"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id bigint, value string")
    got = codec.decode_clean_messages(df).collect()
    assert [r.msg_id for r in got] == [0]
    assert got[0].event_time.isoformat() == "2023-04-01T00:00:00"


def test_clean_json_round_trip_is_exact(spark, sf01_dir):
    clean = plans.clean_readings_of(spark, sf01_dir)
    back = plans.clean_json_roundtrip(spark, sf01_dir)
    assert clean.exceptAll(back).count() == 0 and back.exceptAll(clean).count() == 0


def test_csv_round_trip(spark, odd_dir):
    back = plans.csv_roundtrip(spark, odd_dir)
    source = spark.read.parquet(f"{odd_dir}/smart_readings.parquet")
    # Null and the empty string are alike in CSV.
    norm = lambda df: df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in READING_COLUMNS])
    assert norm(back).exceptAll(norm(source)).count() == 0
    assert norm(source).exceptAll(norm(back)).count() == 0


@pytest.mark.parametrize(
    "value,kept",
    [
        ("[1898553600000, 1000, 3, 22.0, 2.0]", True),
        ("[1898553600000, 1000, 1, 20.0, NaN]", True),
        ("[1898553600000, 1000, 3", False),
        ("[1898553600000, 1000, 3, 22.0]", False),
        ('["x", 1000, 3, 22.0, 2.0]', False),
    ],
)
def test_temperature_result_decoding(spark, value, kept):
    df = spark.createDataFrame([("query1_day", value)], "topic string, value string")
    assert (codec.decode_temperature_results(df).count() == 1) == kept


def _decode(spark, decoder, values):
    messages = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string")
    return {r.msg_id: r for r in decoder(messages, keep=("msg_id",)).collect()}


def test_raw_messages_are_one_array_and_keep_number_text(spark):
    # Made-up messages: whole, with trailing text, and with bare numbers.
    whole = '["d", "a\\"1", ' + ", ".join(["27.0", "1e2", "-0.50"] + ['"7"'] * 20) + ', "x 5", 9]'
    values = [whole, whole + " junk", whole + "]", whole + whole, whole + "," + whole, whole + ",0]", whole + ',"x"]', whole.replace("27.0", "027"), None]
    found = _decode(spark, codec.decode_raw_messages, values)
    assert list(found) == [0]
    assert (found[0].date, found[0].serial_number, found[0].model, found[0].failure, found[0].vault_id) == ("d", 'a"1', "27.0", "1e2", "-0.50")


def test_messages_with_trailing_elements_are_rejected_as_unreadable(spark):
    whole = json.dumps(list(reading()))
    # Made up: text after the array that would make it the first element of another.
    values = [whole, whole + ",0]", whole + ',"x"]']
    messages = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "msg_id long, msg_time timestamp, value string")
    assert {r.msg_id: r.reasons for r in publishing.rejected_messages(messages).collect()} == {1: ["value"], 2: ["value"]}


def test_clean_messages_are_one_object_in_range(spark):
    event = '{"timestamp": %d, "serial_number": "s", "model": "m", "failure": true, "vault_id": 1, "s194_temperature_celsius": 2}'
    values = [event % 0, event % 0 + " junk", event % 0 + ",0]", event % 0 + ',"x"]', event % (2**63 - 1), event % -(2**63)]
    assert list(_decode(spark, codec.decode_clean_messages, values)) == [0]


def test_temperature_results_have_the_right_kinds(spark):
    good = ["[1,1000,3,22.0,2.5]", "[1,1000,1,22,NaN]", '[1,1000,1,22,"NaN"]']
    bad = ['["1",1000,3,22.0,2.0]', '[1,1000,3,"22.0",2.0]', "[1,1000,3,22.0,2.0] x", "[1,1000,3,22.0,2.0],0]", "['1',1000,3,22.0,2.0]", "[1,1000,3.0,22.0,2.0]", "[1,2]"]
    found = _decode(spark, codec.decode_temperature_results, good + bad)
    assert sorted(found) == [0, 1, 2] and str(found[1].stddev_s194) == str(found[2].stddev_s194) == "nan"


def test_ranking_results_have_the_right_kinds(spark):
    good = ['[1,[[1000,2,[["m","s"],["m","t"]]]]]', "[1,[]]"]
    bad = ['[1,[["1000",2,[["m","s"]]]]]', '[1,"[]"]', "[1,[]] x", "[1,[]],0]", '[1,[[1000,2,[["m"]]]]]', '[1,[[1000,2,"[]"]]]', "[1,[[1000,2,[[1,2]]]]]"]
    found = _decode(spark, codec.decode_ranking_results, good + bad)
    assert sorted(found) == [0, 1] and found[0].ranking[0].disks[1].serial_number == "t"


def test_replay_follows_files_and_rows(spark, tmp_path):
    from diskpulse.plans.replay import replay_folder
    from diskpulse.schemas import READING_COLUMNS

    # Three files of unequal size; the largest is neither first nor last by name.
    days = {"a.csv": range(1, 3), "b.csv": range(3, 28), "c.csv": range(28, 31)}
    for name, own in days.items():
        rows = [",".join([f"2031-03-{day:02}T00:00:00.000000"] + ["x"] * (len(READING_COLUMNS) - 1)) for day in own]
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join([",".join(READING_COLUMNS), *rows]) + "\n")
    batch = plans.replay_file(spark, str(tmp_path / "in"), str(tmp_path / "topic")).collect()
    stream = replay_folder(spark, str(tmp_path / "in"), str(tmp_path / "stream"), str(tmp_path / "checkpoint")).collect()
    want = [f"2031-03-{day:02}" for day in range(1, 31)]
    assert [json.loads(r.value)[0][:10] for r in batch] == want == [json.loads(r.value)[0][:10] for r in stream]
