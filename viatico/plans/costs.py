"""Cost documents: parse each exported line once, classify it, flatten the accepted ones.

A line is accepted when it is strict JSON, an object with no repeated key, its
country (``país`` if present, else ``pais``) is text, and the cost object and each of
its four categories, where present, are objects.  Everything else is set aside with
the first reason that applies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from viatico.functions import documents as J
from viatico.functions.text import strip_key
from viatico.operators.documents import resolve_double, resolve_text, split_quarantine
from viatico.sources.landing import spread
from viatico.plans.schemas import (
    CATEGORIES, COSTS_KEY, COUNTRY_KEYS, POPULATION_KEYS, REGION_KEYS, TIERS,
)

LINE_COLUMNS = ["doc_line_id", "collection", "file_name", "line_no", "arrived_at"]

COST_PATHS = {f"costo_{tier}_{cat}": [COSTS_KEY, cat, key] for cat in CATEGORIES for tier, key in TIERS.items()}


def rejection_reason(body: Column, doc: Column) -> Column:
    """The first reason a cost line is set aside, or NULL when it is accepted."""
    country = J.first_present(doc, COUNTRY_KEYS, None)
    bad_category = reduce(lambda a, b: a | b, [J.holds_other(doc, COSTS_KEY, cat) for cat in CATEGORIES])
    return F.coalesce(
        J.parse_failure(body, doc),
        F.when(country.isNotNull() & ~J.is_string(country), F.lit("bad_country"))
        .when(J.holds_other(doc, COSTS_KEY), F.lit("bad_costs"))
        .when(bad_category, F.lit("bad_category")))


def classify_lines(lines: DataFrame, keep: list[str] = LINE_COLUMNS) -> DataFrame:
    """Every line with its parsed document ``doc`` (variant) and ``reason`` (NULL if accepted)."""
    parsed = J.parse_once(spread(lines), "body", keep=[*keep, "body"])
    return parsed.select(*keep, "doc", rejection_reason(F.col("body"), F.col("doc")).alias("reason"))


def cost_fields(doc: Column) -> dict[str, Column]:
    """Country attributes and the 12 daily costs of an accepted document, by output name."""
    country = J.first_present(doc, COUNTRY_KEYS, None)
    fields = {
        "pais": F.when(country.isNull(), F.lit("")).otherwise(strip_key(J.as_text(country))),
        "continente": resolve_text(doc, ["continente"]),
        "region": resolve_text(doc, REGION_KEYS),
        "capital": resolve_text(doc, ["capital"]),
        "poblacion": resolve_double(doc, POPULATION_KEYS),
    }
    fields.update({name: F.try_variant_get(doc, J.path(*keys), "double") for name, keys in COST_PATHS.items()})
    return fields


def cost_documents(lines: DataFrame, keep: list[str] = ("doc_line_id",)) -> DataFrame:
    """Accepted lines flattened: ``keep`` columns, then pais ... costo_alto_entretenimiento."""
    keep = list(keep)
    classified = classify_lines(lines, keep=keep)
    accepted, _ = split_quarantine(classified)
    return accepted.select(*keep, *[c.alias(n) for n, c in cost_fields(F.col("doc")).items()])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines set aside, with collection, file and reason."""
    classified = classify_lines(lines, keep=["doc_line_id", "collection", "file_name"])
    _, rejected = split_quarantine(classified)
    return rejected.select("doc_line_id", "collection", "file_name", "reason")


def staged_cost_lines(lines: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One pass over the lines producing both outcomes, for a single partitioned write.

    Accepted lines carry the flattened columns; rejected ones carry their reason and
    NULL attributes.  ``keep`` names further columns of the lines.
    """
    keep = ["doc_line_id", "collection", "file_name", "arrived_at", *keep]
    classified = classify_lines(lines, keep=keep)
    accepted = F.col("reason").isNull()
    return classified.select(
        *keep,
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        "reason",
        *[F.when(accepted, c).alias(n) for n, c in cost_fields(F.col("doc")).items()],
    )
