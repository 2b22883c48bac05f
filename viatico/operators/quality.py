"""Data-quality operators: counts, key checks, previews and field profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T


def row_counts(spark: SparkSession, datasets: dict[str, DataFrame]) -> DataFrame:
    """``(dataset, rows)`` for each named frame; an empty frame reports 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
             for name, df in datasets.items()]
    return reduce(DataFrame.unionByName, parts)


def key_violations(df: DataFrame, key: list[str] | str, null_is_violation: bool = True) -> DataFrame:
    """Key values held by more than one row (and NULL keys when asked), with ``rows``."""
    key = [key] if isinstance(key, str) else key
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    cond = F.col("rows") > 1
    if null_is_violation:
        cond = cond | reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return grouped.where(cond)


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows; ordered by ``order_by`` when the sample must be repeatable."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def field_profile(docs: DataFrame, group: str, fields: Column) -> DataFrame:
    """``(group, field, documents)``: documents per group carrying each field."""
    return (docs.select(group, F.explode(F.array_distinct(fields)).alias("field"))
            .groupBy(group, "field").agg(F.count(F.lit(1)).alias("documents")))


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
