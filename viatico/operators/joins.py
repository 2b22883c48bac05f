"""Equi-joins on a shared or a differently named key.

Adaptive execution broadcasts a side only when its measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise uses a sort-merge join.
It splits skewed partitions of some plans only; ``hot_keys`` and ``in_pieces`` do so in any.  Chained joins on the same key reuse
the first join's hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def join_same_key(left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Join on what both sides call ``key``; repeated keys multiply rows."""
    return left.join(right, key, how)


def join_mapped_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    how: str = "inner", shared: list[str] = ()) -> DataFrame:
    """Join ``left.left_key = right.right_key``, and on ``shared`` names, keeping only the left key column."""
    return left.join(right.withColumnRenamed(right_key, left_key), [left_key, *shared], how)


def key_census(frames: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per key value in each frame: ``(key, <name>, ...)``, 0 where a frame lacks it.

    Each side is counted before anything is joined (partial aggregation, so a hot key
    costs one row per task), then the small per-key tables are outer-joined.  The
    size of an inner join on the key is the product of the counts, so join sizes and
    key repeats can be known without building the join.
    """
    out = None
    for name, (df, key) in frames.items():
        counted = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
                   .agg(F.count(F.lit(1)).alias(name)))
        out = counted if out is None else out.join(counted, "key", "full_outer")
    return out.fillna(0, subset=list(frames))


PIECE = "_piece"
_SHARE = 1000


def hot_keys(sizes: DataFrame, left: str, right: str) -> DataFrame:
    """Keys that take over a thousandth of the work of a join, so less than a thousand of them.

    ``sizes`` has key and the rows that ``left`` and ``right`` have of it.  The result has key, the number of
    ``pieces`` to cut it into, and whether the left side is the longer one, which is cut.
    """
    rows = F.col(left).cast("double") + F.col(right) + F.col(left).cast("double") * F.col(right)
    total = sizes.agg(F.sum(rows)).first()[0] or 0.0
    return sizes.where(rows * _SHARE > total).select(
        "key", F.ceil(rows * _SHARE / F.lit(total)).cast("int").alias("pieces"), (F.col(left) >= F.col(right)).alias("left_longer"))


def in_pieces(side: DataFrame, key: str, hot: DataFrame, row_id: list[str] | None, cut: Column) -> DataFrame:
    """Number the rows of hot keys by piece, or repeat them for every piece where ``cut`` is false.

    A join on the key and the piece then gives the rows of a join on the key.  ``row_id`` tells the rows of a
    key apart.  ``hot`` is small whatever the data, so it is broadcast.
    """
    marked = side.join(F.broadcast(hot), F.col(key) == F.col("key"), "left")
    pieces = F.coalesce("pieces", F.lit(1))
    every = F.sequence(F.lit(0), pieces - 1)
    one = F.array(F.pmod(F.xxhash64(*row_id), pieces).cast("int")) if row_id else every
    return marked.select(*[side[c] for c in side.columns], F.explode(F.when(cut, one).otherwise(every)).alias(PIECE))
