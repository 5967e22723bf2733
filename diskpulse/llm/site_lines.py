"""Drop lines that many pages of a site share, such as menus, banners and footers.

How common a line is counts relative to its site: the pages of the host that hold
it, over all pages of the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskpulse.session import scratch_dir
from diskpulse.sources.tables import store

#: Share of a host's pages from which on a line is boilerplate.
RATIO = 0.1
#: Pages that must share a line before its ratio counts; on a small site any line is common.
LEAST_PAGES = 3

_UNSEEN = r"(?is)<!--.*?-->|<(script|style|head|template|noscript)\b.*?</\1\s*>|<!doctype[^>]*>"
_BREAKS = r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|tr|ul)\b[^>]*>"
_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&middot;": "·", "&copy;": "©", "&amp;": "&"}


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL, without port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*://([^/?#:]*)", 1))


def visible_lines(html: Column) -> Column:
    """The text lines of a page: one for each block element or line break, trimmed, none empty."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), _UNSEEN, "\n")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), r"<[a-zA-Z/][^>]*>", "")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), F.trim), lambda line: line != "")


def drop_shared_lines(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """page_id, host, text without shared lines, n_lines and n_dropped of each row of ``pages``.

    ``pages`` has page_id, host and lines.  A line goes if at least ``least_pages``
    pages of its host hold it and they are more than ``ratio`` of the host's pages.
    Pages without a host, null or empty, count as one site; null or empty lines give an empty text.

    A host's boilerplate is gathered into one array.  That is small whatever the
    host's size: with n lines a page on average, at most n / ratio lines can be so
    common.
    """
    lines = F.coalesce("lines", F.array().cast("array<string>"))
    site = F.coalesce("host", F.lit(""))
    hashed = pages.select(site.alias("site"), F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x))).alias("own"))
    sizes = hashed.groupBy("site").agg(F.count("*").alias("pages"))
    held = hashed.select("site", F.explode("own").alias("line")).groupBy("site", "line").agg(F.count("*").alias("held"))
    common = held.where(F.col("held") >= least_pages).join(sizes, "site").where(F.col("held") > F.col("pages") * ratio)
    # Stored, so that Spark knows its size: pages stay where they are if it is small, and a
    # large site's pages can be split if it isn't.
    common = store(common.groupBy("site").agg(F.collect_list("line").alias("common")), scratch_dir(pages.sparkSession, "site-lines") + "/common")
    shared = F.coalesce("common", F.array().cast("array<bigint>"))
    kept = F.filter(lines, lambda x: ~F.array_contains(shared, F.xxhash64(x)))
    return (
        pages.withColumn("site", site)
        .join(common, "site", "left")
        .select("page_id", "host", F.size(lines).alias("n_lines"), kept.alias("kept"))
        .select("page_id", "host", F.array_join("kept", "\n").alias("text"), "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"))
    )


def clean_pages(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Extract the text lines of ``pages`` (page_id, url, html) and drop those that the site repeats."""
    path = scratch_dir(pages.sparkSession, "site-lines") + "/lines"
    found = pages.select("page_id", host_of(F.col("url")).alias("host"), visible_lines(F.col("html")).alias("lines"))
    found.write.parquet(path)
    return drop_shared_lines(pages.sparkSession.read.schema(found.schema).parquet(path), ratio, least_pages)
