"""Estimates of the daily costs that the warehouse lacks, from those that are known.

The logarithms of the 12 costs are taken as jointly normal.  Their means and covariances come
from all countries in one aggregation; a missing cost is then what a linear regression on the
country's known costs expects.  So nothing is assumed about which costs go together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from viatico.plans.schemas import COST_COLUMNS, TIERS

PRIOR = 10  # countries' worth of belief that costs are unrelated, which steadies small tables


def relations(warehouse: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the costs' logarithms; a mean is -inf if no known cost is above 0, NaN if none is known."""
    logs = warehouse.select(*COST_COLUMNS, *[F.when(F.col(c) > 0, F.log(c)).alias(f"log_{c}") for c in COST_COLUMNS])
    pairs = list(combinations_with_replacement(range(len(COST_COLUMNS)), 2))
    row = logs.agg(
        *[F.coalesce(F.avg(f"log_{c}"), F.when(F.count(c) > 0, F.lit(float("-inf"))), F.lit(float("nan"))) for c in COST_COLUMNS],
        *[F.coalesce(F.covar_pop(f"log_{COST_COLUMNS[i]}", f"log_{COST_COLUMNS[j]}"), F.lit(0.0)) for i, j in pairs],
        *[F.count(F.col(f"log_{COST_COLUMNS[i]}") + F.col(f"log_{COST_COLUMNS[j]}")) for i, j in pairs]).first()
    n = len(COST_COLUMNS)
    covariance = np.zeros((n, n))
    for (i, j), value, rows in zip(pairs, row[n:n + len(pairs)], row[n + len(pairs):]):
        covariance[i, j] = covariance[j, i] = value if i == j else value * rows / (rows + PRIOR)
    return np.array(row[:n]), covariance


def expected(costs: np.ndarray, mean: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """The costs, a row for each country, with the missing ones (NaN) estimated."""
    filled = costs.copy()
    usable = (costs > 0) & np.isfinite(mean)
    for pattern in np.unique(usable, axis=0):
        rows = (usable == pattern).all(axis=1)
        guess = np.tile(mean, (rows.sum(), 1))
        if pattern.any():
            known = covariance[np.ix_(pattern, pattern)] + 1e-6 * np.eye(pattern.sum())
            weights = np.linalg.solve(known, covariance[pattern])
            guess = guess + (np.log(costs[np.ix_(rows, pattern)]) - mean[pattern]) @ weights
        filled[rows] = np.where(np.isnan(costs[rows]), np.exp(guess), costs[rows])
    return in_order(filled, np.isnan(costs))


def in_order(filled: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """Move estimates so that low <= average <= high in each category, as far as known costs allow."""
    for first in range(0, filled.shape[1], len(TIERS)):
        tiers = range(first, first + len(TIERS))
        above = np.full(len(filled), np.inf)
        for i in reversed(tiers):
            filled[:, i] = np.where(missing[:, i], np.maximum(np.minimum(filled[:, i], above), 0), filled[:, i])
            above = np.where(missing[:, i], above, np.fmin(above, filled[:, i]))
        below = np.zeros(len(filled))
        for i in tiers:
            filled[:, i] = np.where(missing[:, i], np.maximum(filled[:, i], below), filled[:, i])
            below = np.fmax(below, filled[:, i])
    return filled


def missing_costs(warehouse: DataFrame) -> DataFrame:
    """One row for each cost that a country lacks: pais, field and estimate, in dollars.

    The estimate is NULL only if no country has the cost, and 0 if no known one is above 0.
    """
    mean, covariance = relations(warehouse)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            costs = batch[COST_COLUMNS].to_numpy(float, na_value=np.nan)
            rows, fields = np.nonzero(np.isnan(costs))
            yield pd.DataFrame({"pais": batch["pais"].to_numpy()[rows], "field": np.array(COST_COLUMNS)[fields],
                                "estimate": expected(costs, mean, covariance)[rows, fields]})

    incomplete = warehouse.where(" or ".join(f"{c} is null" for c in COST_COLUMNS)).select("pais", *COST_COLUMNS)
    found = incomplete.mapInPandas(fill, "pais string, field string, estimate double")
    return found.withColumn("estimate", F.when(~F.isnan("estimate"), F.col("estimate")))
