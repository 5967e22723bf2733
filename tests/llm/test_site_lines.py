"""Shared lines of a site against plain counting, and the text lines of a page."""

from __future__ import annotations

import random
from collections import Counter

from diskpulse.llm.site_lines import clean_pages, drop_shared_lines

SCHEMA = "page_id long, host string, lines array<string>"


def test_equals_plain_counting(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        host = rng.choice(["big", "big", "big", "mid", "small", None])
        common = [f"menu {k}" for k in range(6) if rng.random() < 0.05 * (k + 1)]
        rows.append((i, host, [*common, f"own {i}", f"own {i}", f"rare {rng.randrange(60)}"]))
    rows += [(500, "lone", ["only", "page"]), (501, "big", []), (502, "big", None)]
    found = {r.page_id: r for r in drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    pages = Counter(host for _, host, _ in rows)
    held = Counter((host, line) for _, host, lines in rows for line in set(lines or ()))
    assert len(found) == len(rows)
    for key, host, lines in rows:
        kept = [x for x in lines or () if held[host, x] < 3 or held[host, x] <= 0.1 * pages[host]]
        assert (found[key].text, found[key].n_dropped) == ("\n".join(kept), len(lines or ()) - len(kept))


def test_pages_lose_their_menus(spark):
    html = "<head><title>t</title></head><ul><li><a href='/'>Home</a></li></ul><p>Page {} &amp; <b>more</b><br>text<!-- x --></p>"
    rows = [(i, f"https://A.example:80/{i}", html.format(i), "x") for i in range(5)]
    rows += [(5, None, None, "x"), (6, "no address", "plain", "x")]
    found = {r.page_id: r for r in clean_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert (found[2].host, found[2].text, found[2].n_lines) == ("a.example", "Page 2 & more", 3)
    assert (found[5].text, found[6].text, found[6].host) == ("", "plain", "")
    assert clean_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
