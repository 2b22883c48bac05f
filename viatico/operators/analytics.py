"""Ranking and summary operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a top-k, with no global sort."""
    return df.orderBy(*order).limit(k)


def sort_groups(df: DataFrame, order: list[Column]) -> DataFrame:
    """A full sort of a (small) grouped result."""
    return df.orderBy(*order)


def group_summary(df: DataFrame, key: str, count_name: str, averages: dict[str, Column]) -> DataFrame:
    """Per group: ``COUNT(*)`` and the average of each expression over its non-NULL values."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name),
                               *[F.avg(e).alias(n) for n, e in averages.items()])


def approx_distinct(df: DataFrame, key: str, value: str, rsd: float = 0.01,
                    name: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``key`` (relative error ``rsd``)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def approx_quantiles(df: DataFrame, key: str, value: str, probabilities: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of ``value`` per ``key`` (rank error about 1/accuracy)."""
    probs = list(probabilities.values())
    q = df.groupBy(key).agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    return q.select(key, *[F.col("_q")[i].alias(n) for i, n in enumerate(probabilities)])
