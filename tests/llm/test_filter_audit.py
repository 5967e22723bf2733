"""The filter audit against running every order over the documents one by one."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from diskpulse.llm.filter_audit import COUNTS, audit_orders, failure_cells

DOCS = "doc_id long, text string, lang string, failed string"
LABELS = "doc_id long, quality int, toxic int"


def failures(docs) -> list[str]:
    """Filters that each document fails."""
    found = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, *_ in docs),
        }
        found.append("".join(name for name, fail in fails.items() if fail))
    return found


def audited(docs, labels) -> dict:
    """Counts by part, order and step, from each document's own way through each order."""
    failed = failures(docs)
    good = {doc_id for doc_id, quality, _ in labels if quality == 1}
    toxic = {doc_id for doc_id, _, toxic in labels if toxic == 1}
    parts = {lang or "" for _, _, lang, _ in docs}
    out = {(part, "".join(o), k): Counter() for part in parts for o in permutations("ABCDE") for k in range(1, 6)}
    shapley = Counter()
    for (doc_id, _, lang, _), fails in zip(docs, failed, strict=True):
        for order in map("".join, permutations("ABCDE")):
            alive = True
            for step, name in enumerate(order, 1):
                count = out[lang or "", order, step]
                removed = alive and name in fails
                count["redundant"] += name in fails and not alive
                count["unique_fails"] += fails == name
                count["removed"] += removed
                count["good_lost"] += removed and doc_id in good
                count["toxic_lost"] += removed and doc_id in toxic
                shapley[lang or "", name] += removed
                alive = alive and not removed
                count["kept"] += alive
    return {key: (*[count[c] for c in COUNTS], shapley[key[0], key[1][key[2] - 1]]) for key, count in out.items()}


def test_all_orders_equal_the_document_wise_run(spark):
    rng = random.Random(3)
    docs = [(None, "A", None, None), (None, "A", "en", None), (7, None, "en", None), (8, "", "", None), (9, " \n ", "de", None)]
    for doc_id in range(10, 60):
        words = [rng.choice(["river", "Stone", "LIGHT", "ünder"]) + str(rng.randrange(rng.choice([9, 999]))) for _ in range(rng.choice([5, 99, 100, 130]))]
        text = rng.choice([" ", "\n", " \x0b", "  "]).join(words) + rng.choice(["", "", " 5%"])
        docs.append((doc_id, rng.choice([text, text, docs[-1][1]]), rng.choice(["en", "de", None]), "x"))
    docs += docs[-3:]
    labels = [(d, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for d in range(5, 50)] + [(20, 1, 0), (20, 0, 1)]
    cells = failure_cells(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    rows = audit_orders(cells).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in [*COUNTS, "shapley"]) for r in rows}
    assert len(rows) == len(found)
    assert found == audited(docs, labels)


def test_an_empty_table_has_no_parts(spark):
    cells = failure_cells(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert audit_orders(cells).collect() == []


def test_documents_that_pass_everything_give_zeros(spark):
    text = " ".join(f"word{i}" for i in range(120))
    cells = failure_cells(spark.createDataFrame([(1, text, "en", "")], DOCS), spark.createDataFrame([], LABELS))
    rows = audit_orders(cells).collect()
    assert len(rows) == 600
    assert {(r.kept, r.removed, r.redundant, r.shapley) for r in rows} == {(1, 0, 0, 0)}
