"""One record per country from all sources, with spelling variants merged and gaps filled.

The sources are preferred in the order costs, prices, ageing sheet, population sheet.  Each
column takes its first known value in that order, the newest document first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from viatico.functions.text import fold_name, strip_key
from viatico.plans.schemas import INTEGRATED_COLUMNS, INTEGRATED_SCHEMA, PRICE_KEY

SOURCES = ["costs", "prices", "aging", "population"]


def _records(rows: DataFrame, source: str, order: list[Column]) -> DataFrame:
    """A source's rows in one shape, with their place among all records: the smaller counts first."""
    numbers = [c.cast("long") for c in order] + [F.lit(0).cast("long")] * (4 - len(order))
    text = F.col("_id") if "_id" in rows.columns else F.lit("")
    place = F.struct(F.lit(SOURCES.index(source)).alias("source"), *[c.alias(f"n{i}") for i, c in enumerate(numbers)], text.alias("id"))
    return rows.where("pais != ''").select(place.alias("place"), *[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in INTEGRATED_SCHEMA])


def _newest_first(*order: str) -> list[Column]:
    return [-(F.unix_micros(c) if c == "arrived_at" else F.col(c).cast("long")) for c in order]


def country_master(costs: DataFrame, prices: DataFrame, aging: DataFrame, population: DataFrame) -> DataFrame:
    """One row per country that any source names.

    ``costs`` and ``prices`` are all accepted documents with their order columns.  Names are one
    country's if they are equal without case and accents.  Records are reduced to one for each
    spelling first, so that each is folded once and a frequent country is no burden.
    """
    records = reduce(DataFrame.unionByName, [
        _records(costs, "costs", _newest_first("arrived_at", "revised", "doc_line_id")),
        _records(prices.select("arrived_at", "resent", "file_id", "position", "pais", PRICE_KEY), "prices",
                 _newest_first("arrived_at", "resent", "file_id", "position")),
        _records(aging.withColumnRenamed("nombre_pais", "pais"), "aging", [F.col("id_pais")]),
        _records(population.withColumn("pais", strip_key("pais")), "population", [])])
    kinds = dict(records.dtypes)

    def known(name: str) -> Column:
        there = F.col(name).isNotNull() if kinds[name] != "string" else F.coalesce(F.col(name) != "", F.lit(False))
        return F.when(there, F.struct("place", F.col(name).alias("value")))

    spelled = records.groupBy(F.col("pais").alias("name")).agg(
        F.collect_set("place.source").alias("sources"), *[F.min(known(c)).alias(c) for c in INTEGRATED_COLUMNS])
    merged = spelled.groupBy(fold_name("name").alias("folded")).agg(
        F.array_distinct(F.flatten(F.collect_set("sources"))).alias("sources"), *[F.min(c).alias(c) for c in INTEGRATED_COLUMNS])
    names = F.array(*map(F.lit, SOURCES))
    return merged.select(*[F.col(f"{c}.value").alias(c) for c in INTEGRATED_COLUMNS],
                         F.array_sort(F.transform("sources", lambda i: F.get(names, i))).alias("sources"))
