"""Join rows with what is known of their keys, whatever share of the rows a key holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1000


def attach(rows: DataFrame, known: DataFrame, key: str, size: str) -> DataFrame:
    """Add the columns of ``known``, which has one row for each key of ``rows``, nulls included.

    ``size`` names its column with the number of rows of each key.  Keys with over a
    thousandth of all rows are less than a thousand, so they are broadcast and their rows
    stay where they are; only rows of rarer keys are shuffled, and none of those keys
    is large.
    """
    total = known.agg(F.sum(size)).first()[0] or 0
    frequent = F.col(size) > total / _PARTS
    hot, rare = F.broadcast(known.filter(frequent)), known.filter(~frequent)
    same = lambda other: F.col(f"r.{key}").eqNullSafe(F.col(f"k.{key}"))
    added = [F.col(f"k.{c}") for c in known.columns if c != key]
    rows = rows.alias("r")
    in_place = rows.join(hot.alias("k"), same(hot)).select("r.*", *added)
    others = rows.join(hot.alias("k"), same(hot), "left_anti").alias("r")
    return in_place.union(others.join(rare.alias("k"), same(rare)).select("r.*", *added))
