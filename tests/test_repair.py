"""Repaired readings against their SQL and a comparison with every known disk; all readings are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from diskpulse.operators.cleaning import clean_events, damaged_events
from diskpulse.operators.repair import repaired_readings
from diskpulse.plans import repair as plans
from tests.compare import assert_same_rows
from tests.rows import reading, readings_df


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_readings_equal_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(plans.repaired_readings(spark, base), plans.REPAIRED_READINGS_SQL, base)


def one_apart(a: str, b: str) -> bool:
    """Whether the texts are equal or one code point apart, white space and ASCII case aside."""
    a, b = ("".join(c.upper() if c.isascii() else c for c in t or "" if not c.isspace()) for t in (a, b))
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :] or a == b


def test_repairs_equal_a_look_at_every_disk(spark, scratch):
    rng = random.Random(4)
    disks = [("".join(rng.choices("AB1", k=rng.randrange(1, 6))), rng.choice(["M1", "M2", "X 9"]), str(rng.randrange(2))) for _ in range(25)]
    clean, damaged = [], []
    for serial, model, vault in disks:
        days = rng.sample(range(1, 7), 3)
        clean += [(serial, model, vault, day) for day in days]
        for day in range(1, 7):
            at = rng.randrange(len(serial) + 1)
            broken = serial[:at] + rng.choice("é*　#a") + serial[at + rng.randrange(2) :]
            damaged.append(rng.choice([(broken, model, vault, day), (serial, f"{model}é", vault, day), (None, model, vault, day), (serial.lower() + "a", None, vault, day)]))
    damaged += [*damaged[:5], ("é" * 5000, "M1", "0", 1)]
    rows = readings_df(
        spark,
        [reading(serial_number=s, model=m, vault_id=v, date=f"2023-04-0{d}T00:00:00.0") for s, m, v, d in clean + damaged],
    )
    found = repaired_readings(damaged_events(rows), clean_events(rows), scratch + "/repaired").collect()
    present, known = {(s, m, d) for s, m, _, d in clean}, {(s, m, v) for s, m, v, _ in clean}
    expected = []
    for s, m, v, d in damaged:
        fits = [k for k in known if k[2] == v and one_apart(s, k[0]) and one_apart(m, k[1]) and (k[0], k[1], d) not in present]
        if len(fits) == 1:
            expected.append((fits[0][0], fits[0][1], int(v), d, s, m))
    got = [(r.serial_number, r.model, r.vault_id, r.event_time.day, r.damaged_serial_number, r.damaged_model) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr) and expected
