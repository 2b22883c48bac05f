"""Spending levels: the warehouse's countries grouped by their average daily costs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, functions as F

from viatico.plans.reports import avg_day
from viatico.plans.schemas import CATEGORIES

AVERAGES = [f"costo_promedio_{c}" for c in CATEGORIES]


# Spread-out starts find groups that lie apart; of few points they may find too few groups, random ones don't.
STARTS = [("k-means||", 1), ("k-means||", 2), ("random", 2)]


def spending_levels(warehouse: DataFrame, k: int = 3) -> DataFrame:
    """The level of each country whose four average costs are above 0: 1 is the cheapest, at most ``k``.

    Countries are grouped by the logarithms of the four costs, so that ratios count and not
    dollars.  K-means depends on where it starts, so the best of several starts is taken.
    Equal countries are one weighted point; with fewer than ``k`` points each is a level.
    """
    priced = warehouse.where(" and ".join(f"{c} > 0" for c in AVERAGES)).select(
        "pais", avg_day().alias("costo_diario_promedio_usd"), *[F.log(c).alias(c) for c in AVERAGES])
    vectors = VectorAssembler(inputCols=AVERAGES, outputCol="point")
    points = vectors.transform(priced.groupBy(*AVERAGES).agg(F.count("*").cast("double").alias("weight"))).select("point", "weight")
    k = min(k, points.limit(k).count())
    if k < 2:
        return priced.select("pais", F.lit(1).alias("level"), "costo_diario_promedio_usd")
    points = points.persist()
    try:
        models = [KMeans(k=k, featuresCol="point", weightCol="weight", predictionCol="found", initMode=mode, seed=seed,
                         maxIter=100, tol=5e-3).fit(points) for mode, seed in STARTS]
    finally:
        points.unpersist()
    best = min(models, key=lambda m: (sum(size == 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
    found = best.transform(vectors.transform(priced)).select("pais", "found", "costo_diario_promedio_usd")
    means = found.groupBy("found").agg(F.avg("costo_diario_promedio_usd").alias("mean")).orderBy("mean", "found").collect()
    levels = F.create_map(*[F.lit(x) for level, row in enumerate(means, 1) for x in (row.found, level)])
    return found.select("pais", F.element_at(levels, F.col("found")).alias("level"), "costo_diario_promedio_usd")
