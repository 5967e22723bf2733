"""Physical plans: no Python evaluation, pruned scans, bounded top-k."""

from __future__ import annotations

import pytest

from diskpulse.operators.publishing import replay_in_order
from diskpulse.plans import cleaning, messages, ranking, temperature
from diskpulse.schemas import READING_COLUMNS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_scan_reads_only_used_columns(spark, sf01_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    text = plan_text(temperature.vault_temperature_1d(spark, sf01_dir))
    schema = text[text.index("ReadSchema: ") :].split("\n")[0]
    for used in ("date", "serial_number", "model", "failure", "vault_id", "s194_temperature_celsius"):
        assert used in schema
    assert "s9_power_on_hours" not in schema and "s1_read_error_rate" not in schema


def test_ranking_limits_each_window_before_the_shuffle(spark, sf01_dir):
    df = ranking.failure_ranking_3d(spark, sf01_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in final and "Final" in final


def test_cleaning_parses_each_date_once(spark, sf01_dir):
    text = plan_text(cleaning.clean_readings(spark, sf01_dir))
    assert text.count("gettimestamp") == 1


def test_messages_are_parsed_once(spark, sf01_dir):
    assert plan_text(messages.raw_message_decode(spark, sf01_dir)).count("parseJson") == 1


def test_failures_are_picked_in_the_scan(spark, sf01_dir):
    text = plan_text(ranking.failure_ranking_3d(spark, sf01_dir))
    assert "Not(EqualTo(failure,0))" in text


def test_clean_messages_are_parsed_once(spark, sf01_dir):
    assert plan_text(messages.decode_clean_messages(spark, sf01_dir)).count("parseJson") == 1


def test_replayed_readings_stay_in_their_tasks(spark):
    readings = spark.createDataFrame([("a.csv", *["1"] * len(READING_COLUMNS))], ["file", *READING_COLUMNS])
    text = plan_text(replay_in_order(readings, ["a.csv", "b.csv"]))
    assert "BroadcastExchange" in text and "hashpartitioning" not in text
