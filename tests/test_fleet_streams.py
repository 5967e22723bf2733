"""The fleet's streams give the same result for every batching and order, also when a batch is done again."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from diskpulse.operators.publishing import raw_to_events
from diskpulse.plans import fleet_streams
from diskpulse.sources.topics import read_folder_topic
from diskpulse.streaming import disks_out, readings_table
from tests.compare import assert_same_rows, same_rows
from tests.rows import raw_message, reading


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streams_equal_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(fleet_streams.stream_disks_out(spark, base), fleet_streams.STREAM_DISKS_OUT_SQL, base)
    assert_same_rows(fleet_streams.stream_readings_table(spark, base), fleet_streams.STREAM_READINGS_TABLE_SQL, base)


def test_any_order_a_restart_and_a_batch_done_again(spark, sf01_dir, tmp_path):
    table = pq.read_table(os.path.join(sf01_dir, "disk_messages.parquet"))
    order = list(range(8))
    random.Random(5).shuffle(order)
    topic, size = tmp_path / "topic", -(-table.num_rows // 8)
    topic.mkdir()

    def run() -> None:
        for name, start in (("out", disks_out.start), ("table", readings_table.start)):
            source = read_folder_topic(spark, str(topic), max_files_per_trigger=2)
            to_events = [raw_to_events] if name == "out" else []
            start(spark, source, *to_events, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")).awaitTermination()

    for half in (order[:4], order[4:]):
        for i in half:
            pq.write_table(table.slice(i * size, size), topic / f"part-{i}.parquet")
        run()
        # Forget that the last batch was committed, as after a crash.
        for name in ("out", "table"):
            commits = tmp_path / f"{name}-checkpoint" / "commits"
            last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
            for p in (commits / str(last), commits / f".{last}.crc"):
                p.unlink(missing_ok=True)
    run()
    assert_same_rows(disks_out.read_disks_out(spark, str(tmp_path / "out")), fleet_streams.STREAM_DISKS_OUT_SQL, sf01_dir)
    found = readings_table.read_readings_table(spark, str(tmp_path / "table"))
    assert_same_rows(found, fleet_streams.STREAM_READINGS_TABLE_SQL, sf01_dir)


def test_a_late_failure_corrects_the_rows_after_it(spark, tmp_path):
    def failure(serial, date):
        return (raw_message(reading(serial_number=serial, failure="1", date=f"{date}.0")),)

    def process(number, *failures):
        messages = spark.createDataFrame([failure(*f) for f in failures], "value string")
        disks_out.process_batch(spark, str(tmp_path), raw_to_events(messages, keep=[]), number)
        return {r.serial_number: r.disks_out for r in disks_out.read_disks_out(spark, str(tmp_path)).collect()}

    # B fails just within three days of A, C exactly three days after A.
    assert process(0, ("A", "2023-04-01T00:00:00"), ("B", "2023-04-03T23:59:59"), ("C", "2023-04-04T00:00:00")) == {"A": 1, "B": 2, "C": 2}
    assert process(1, ("D", "2023-04-02T00:00:00"), ("D", "2023-04-09T00:00:00")) == {"A": 1, "B": 3, "C": 3, "D": 2}
    # A turns out to have failed earlier, out of reach of all others.
    assert process(2, ("A", "2023-03-01T00:00:00")) == {"A": 1, "B": 2, "C": 3, "D": 1}
    published = spark.read.parquet(f"{tmp_path}/published").where("batch_id = 2").select("serial_number", "disks_out").collect()
    assert not same_rows(published, [("A", 1), ("B", 2), ("D", 1)])
