"""URL filter: curated rules first, then a model of hashed character n-grams.

The model is a logistic regression on the n-grams of host and path.  It learns
from a small table of labelled URLs, so it carries the curators' choices over to
hosts and paths that no rule names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskpulse.llm.text import pieces, windows

#: Labelled URLs to learn from at most.
SAMPLE_URLS = 20_000
WIDTHS = (3, 4, 5)
BUCKET_BITS = 18


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the paths of a host and all its subdomains that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def apply_rules(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add host, path and the longest rule that fits, with its verdict; both null if none does."""
    host, path = split_url(F.col("url"))
    found = urls.withColumns({"host": host, "path": path})
    rule = verdict = F.lit(None).cast("string")
    for one in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == one.host) | F.col("host").endswith("." + one.host)) & F.col("path").startswith(one.path)
        rule = F.when(fits, one.text).otherwise(rule)
        verdict = F.when(fits, one.verdict).otherwise(verdict)
    return found.withColumns({"rule": rule, "rule_verdict": verdict})


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Bucket and URL number of each n-gram, and the number of URLs, piece by piece."""
    for texts in pieces(column):
        owners = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
        buckets, owner = [], []
        for width in WIDTHS:
            hashes, first = windows(texts.data.astype(np.uint64) + np.uint64(1), owners, width)
            buckets.append((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
            owner.append(owners[first])
        yield np.concatenate(buckets), np.concatenate(owner), len(texts)


class UrlModel:
    """Logistic regression over hashed n-gram counts, scaled by their number."""

    def __init__(self) -> None:
        self.weights, self.bias = np.zeros(1 << BUCKET_BITS), 0.0

    def scores(self, column: pa.Array) -> np.ndarray:
        """Each URL's chance of being one to allow."""
        found = [np.zeros(0)]
        for buckets, owner, n in _grams(column):
            length = np.sqrt(np.maximum(1, np.bincount(owner, minlength=n)))
            found.append(np.bincount(owner, weights=self.weights[buckets], minlength=n) / length + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30)))

    def fit(self, column: pa.Array, allowed: np.ndarray, rounds: int = 200, rate: float = 2.0) -> None:
        """Gradient descent over all labelled URLs, with both labels weighing the same."""
        if len(set(allowed.tolist())) < 2:
            self.bias = 0.0 if not len(allowed) else (4.0 if allowed[0] else -4.0)
            return
        buckets, owner, upto = [], [], 0
        for own, which, n in _grams(column):
            buckets.append(own)
            owner.append(which + upto)
            upto += n
        used, column_of = np.unique(np.concatenate(buckets), return_inverse=True)
        row_of = np.concatenate(owner)
        value = 1 / np.sqrt(np.maximum(1, np.bincount(row_of, minlength=upto)))
        weigh = np.where(allowed, 0.5 / allowed.mean(), 0.5 / (1 - allowed.mean())) / len(allowed)
        weights, bias = np.zeros(len(used)), 0.0
        for _ in range(rounds):
            total = np.bincount(row_of, weights=weights[column_of], minlength=upto) * value + bias
            slope = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - allowed) * weigh
            weights -= rate * (np.bincount(column_of, weights=(slope * value)[row_of], minlength=len(used)) + 1e-5 * weights)
            bias -= rate * slope.sum()
        self.weights[used], self.bias = weights, float(bias)


def train(labelled: DataFrame, most: int = SAMPLE_URLS) -> UrlModel:
    """Fit on ``labelled`` (host, path, verdict), at most ``most`` rows, chosen by a hash of the URL."""
    text = F.concat("host", "path")
    rows = labelled.where(F.col("verdict").isin("allow", "block")).select(text.alias("url"), "verdict")
    rows = rows.where("url <> ''").orderBy(F.xxhash64("url"), "url", "verdict").limit(most).collect()
    model = UrlModel()
    model.fit(pa.array([r.url for r in rows], pa.string()), np.array([r.verdict == "allow" for r in rows], dtype=float))
    return model


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """page_id, host, path, rule, score and verdict (allow or block) of each row of ``pages`` (page_id, url).

    A rule's verdict holds; without one, a URL is allowed if its score is 0.5 or
    more.  A null URL, or one without ``://``, has an empty host and path.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(model.scores(batch.column("address")), pa.float64()))

    found = apply_rules(pages.select(F.col("page_id").cast("long").alias("page_id"), "url"), rules)
    found = found.select("page_id", "host", "path", "rule", "rule_verdict", F.concat("host", "path").alias("address"))
    schema = "page_id long, host string, path string, rule string, rule_verdict string, address string, score double"
    verdict = F.coalesce("rule_verdict", F.when(F.col("score") >= 0.5, "allow").otherwise("block"))
    return found.mapInArrow(judge, schema).select("page_id", "host", "path", "rule", "score", verdict.alias("verdict"))
