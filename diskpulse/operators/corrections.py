"""Published results compared with those that count every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_results(
    published: DataFrame, corrected: DataFrame, keys: Sequence[str], values: Sequence[str], by: str
) -> DataFrame:
    """The ``corrected`` results whose column ``by`` differs from the published one.

    Returns ``keys``, then each of ``values`` as published (``published_<name>``, null
    when nothing was) and as corrected.  Both sides hold one row for each of ``keys``,
    none of them null; these are results, so the join is small next to the readings.
    """
    old = published.select(*keys, *[F.col(v).alias(f"published_{v}") for v in values])
    both = corrected.join(old, list(keys), "left")
    columns = [c for v in values for c in (f"published_{v}", v)]
    return both.where(~F.col(by).eqNullSafe(F.col(f"published_{by}"))).select(*keys, *columns)
