"""Silent-disk alerts against a loop over messages that looks at every disk after each."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from diskpulse.schemas import DAY_MS
from diskpulse.sources.topics import message_runs
from diskpulse.streaming import silent_disks

T0 = dt.datetime(2030, 1, 1)
E0 = dt.datetime(2023, 4, 1)
EVENTS = "msg_time timestamp, msg_id long, event_time timestamp, serial_number string, model string, failure boolean, vault_id int"


def ms(time: dt.datetime) -> int:
    return int((time - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def brute_force(events) -> set:
    clock, seen, vaults, failed, alerts = 0, {}, {}, set(), set()
    for _, _, time, serial, model, failure, vault in sorted(events):
        disk, clock = (model, serial), max(clock, ms(time))
        if ms(time) > seen.get(disk, 0):
            seen[disk], vaults[disk] = ms(time), vault
        if failure:
            failed.add(disk)
        alerts |= {(*d, t, vaults[d]) for d, t in seen.items() if clock >= t + 3 * DAY_MS and d not in failed}
    return alerts


#: Hours of the reading, disk, whether it fails, and whether its message comes in a new run.
message = st.tuples(st.integers(0, 14 * 24), st.integers(0, 4), st.sampled_from([False] * 9 + [True]), st.booleans())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message, min_size=1, max_size=40), st.booleans())
def test_alerts_equal_a_loop_over_messages(spark, messages, in_order):
    rows, runs = [], [[]]
    for i, (hours, disk, failure, cut) in enumerate(sorted(messages, key=lambda m: m[0] // 24) if in_order else messages):
        rows.append((T0 + dt.timedelta(minutes=i // 3), i, E0 + dt.timedelta(hours=hours), f"S{disk}", "M", failure, 1000 + i))
        if cut and len(runs) < 4:
            runs.append([])
        runs[-1].append(rows[-1])
    job = silent_disks.SilenceAlerts(tempfile.mkdtemp(prefix="silence-"))
    last = silent_disks.Progress()
    for number, run in enumerate(runs):
        last = silent_disks.process_run(spark, job, spark.createDataFrame(run, EVENTS), number, last, since=number // 2)
        assert silent_disks.last_progress(spark, job) == last
    found = [tuple(r) for r in silent_disks.read_alerts(spark, job).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows)


def land(table: pa.Table, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_runs_end_only_between_files_that_do_not_overlap():
    rng = random.Random(2)
    for _ in range(200):
        starts = [rng.randrange(40) for _ in range(12)]
        files = [(f"f{i}", (T0, s), (T0, s + rng.randrange(5))) for i, s in enumerate(starts)]
        runs = list(message_runs(files, 3))
        assert sorted(p for run in runs for p in run) == sorted(p for p, *_ in files)
        places = {path: (first, last) for path, first, last in files}
        for run, following in zip(runs, runs[1:]):
            assert len(run) >= 3
            assert max(places[p][1] for p in run) < min(places[p][0] for p in following)
