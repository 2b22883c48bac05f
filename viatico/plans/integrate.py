"""Integration of costs, prices and ageing rows on the exact country name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from viatico.operators.joins import PIECE, hot_keys, in_pieces, join_mapped_key, join_same_key, key_census
from viatico.plans.schemas import COST_COLUMNS, INTEGRATED_COLUMNS, PRICE_KEY

COST_SIDE = ["pais", "continente", "region", "capital", "poblacion", *COST_COLUMNS]


def _paired(costs: DataFrame, prices: DataFrame, hot: DataFrame) -> DataFrame:
    """Cost and price documents of the same country, those of hot countries in pieces."""
    return join_same_key(in_pieces(costs, "pais", hot, ["doc_line_id"], F.col("left_longer")),
                         in_pieces(prices, "pais", hot, ["file_id", "position"], ~F.col("left_longer")), ["pais", PIECE])


def join_costs_prices(costs: DataFrame, prices: DataFrame) -> DataFrame:
    """Every accepted cost document paired with every price document of its country.

    Both tables are read twice, first to count the documents of each country.
    """
    sizes = key_census({"costs": (costs, "pais"), "prices": (prices, "pais")})
    return _paired(costs.select("doc_line_id", "pais"), prices.select("file_id", "position", "pais", PRICE_KEY),
                   hot_keys(sizes, "costs", "prices")).select("doc_line_id", "file_id", "position", "pais", PRICE_KEY)


def integrate(costs: DataFrame, prices: DataFrame, aging: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """One row per (cost, price, ageing) triple sharing a country, in warehouse column order.

    Attributes come from the cost document, the price from the price document and
    only the ageing rate from the ageing row.  Repeated keys multiply rows.  Countries with
    much of the data, known from the ``census`` of the three tables, are dealt to several tasks.
    """
    counted = census(costs, prices, aging) if counted is None else counted
    hot = hot_keys(counted.withColumnRenamed("pais", "key"), "costs", "prices")
    joined = _paired(costs.select("doc_line_id", *COST_SIDE), prices.select("file_id", "position", "pais", PRICE_KEY), hot)
    rates = in_pieces(aging.select("nombre_pais", "tasa_de_envejecimiento"), "nombre_pais", hot, None, F.lit(False))
    return join_mapped_key(joined, rates, "pais", "nombre_pais", shared=[PIECE]).select(*INTEGRATED_COLUMNS)


def census(costs: DataFrame, prices: DataFrame, aging: DataFrame) -> DataFrame:
    """Per country: rows in each source and the sizes of both joins, from counts alone."""
    c = key_census({"costs": (costs, "pais"), "prices": (prices, "pais"), "aging": (aging, "nombre_pais")})
    return c.select(F.col("key").alias("pais"), "costs", "prices", "aging",
                    (F.col("costs") * F.col("prices")).alias("costs_prices"),
                    (F.col("costs") * F.col("prices") * F.col("aging")).alias("integrated"))


@dataclass
class Funnel:
    costs: int
    prices: int
    aging: int
    costs_prices: int
    integrated: int
    repeated_keys: int

    def as_rows(self) -> list[tuple[str, int]]:
        return [("costs", self.costs), ("prices", self.prices), ("aging", self.aging),
                ("costs_prices", self.costs_prices), ("integrated", self.integrated)]


def funnel(census_df: DataFrame) -> Funnel:
    """Input sizes, join sizes and the number of repeated integration keys, in one job."""
    row = census_df.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["costs", "prices", "aging", "costs_prices", "integrated"]],
        F.count_if(F.col("integrated") > 1).alias("repeated_keys"),
    ).first()
    return Funnel(**row.asDict())


def funnel_frame(census_df: DataFrame) -> DataFrame:
    """``(stage, rows)`` for the five funnel stages, as a distributed result."""
    sums = census_df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ["costs", "prices", "aging", "costs_prices", "integrated"]])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("stage"), F.col(c).alias("rows"))
        for c in ["costs", "prices", "aging", "costs_prices", "integrated"]])).alias("s")).select("s.*")


def repeated_keys(census_df: DataFrame) -> DataFrame:
    """Country keys the integration would hold more than once, with their row count."""
    return census_df.where(F.col("integrated") > 1).select("pais", F.col("integrated").alias("rows"))
