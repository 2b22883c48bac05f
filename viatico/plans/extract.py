"""Extracts feeding the integration: costs, prices and ageing rows, keyed by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from viatico.functions import documents as J
from viatico.functions.text import strip_key
from viatico.plans import costs
from viatico.plans.schemas import COUNTRY_KEYS, PRICE_KEY


def extract_costs(lines: DataFrame) -> DataFrame:
    """One row per accepted cost line: doc_line_id, country attributes and 12 daily costs.

    Blank countries are kept; repeats are kept; the continent comes from the document.
    """
    return costs.cost_documents(lines, keep=["doc_line_id"])


def price_fields(doc) -> dict:
    """Country, price and the reason a price document is not usable (NULL if usable)."""
    country = J.first_present(doc, COUNTRY_KEYS, None)
    bad = country.isNotNull() & ~J.is_string(country)
    pais = F.when(country.isNull(), F.lit("")).otherwise(strip_key(J.as_text(country)))
    price = J.get(doc, PRICE_KEY)
    return {
        "pais": pais,
        PRICE_KEY: F.when(J.is_number(price), J.as_double(price)),
        "reason": F.when(bad, F.lit("bad_country")).when(pais == F.lit(""), F.lit("blank_country")),
    }


def classify_prices(documents: DataFrame) -> DataFrame:
    """Loaded price documents with pais, price and reason (bad_country / blank_country / NULL)."""
    fields = price_fields(F.col("doc"))
    return documents.select("file_id", "position", *[c.alias(n) for n, c in fields.items()])


def extract_prices(documents: DataFrame) -> DataFrame:
    """Country and price per loaded price document; blank countries dropped.

    Documents whose country is not text (null or a number) are the quarantine of
    :func:`price_rejects`.  NULL prices and repeated countries are kept.
    """
    return (classify_prices(documents).where(F.col("reason").isNull())
            .select("file_id", "position", "pais", PRICE_KEY))


def price_rejects(documents: DataFrame) -> DataFrame:
    """Price documents the extract drops (blank country) or quarantines (bad country)."""
    return classify_prices(documents).where(F.col("reason").isNotNull()).select("file_id", "position", "reason")


class AmbiguousCountryColumn(ValueError):
    """The price collection uses both country spellings, or neither."""


def extract_prices_columnar(documents: DataFrame) -> DataFrame:
    """Price extract that picks one country column for the whole collection.

    The collection must use exactly one spelling; otherwise this raises
    :class:`AmbiguousCountryColumn`.  The value is stripped, blanks are kept and a
    non-text or null value gives NULL.
    """
    doc = F.col("doc")
    usage = documents.agg(*[F.count_if(J.get(doc, k).isNotNull()).alias(k) for k in COUNTRY_KEYS]).first()
    used = [k for k in COUNTRY_KEYS if usage[k]]
    if len(used) != 1:
        raise AmbiguousCountryColumn(f"country spellings in use: {used or 'none'}")
    value = J.get(doc, used[0])
    return documents.select(
        "file_id", "position",
        F.when(J.is_string(value), strip_key(J.as_text(value))).alias("pais"),
        J.as_double(J.get(doc, PRICE_KEY)).alias(PRICE_KEY),
    )


def extract_aging(staged: DataFrame) -> DataFrame:
    """Staged ageing rows with a name, the name stripped for joining; repeats kept."""
    return staged.where(F.col("nombre_pais").isNotNull()).select(
        "id_pais", strip_key("nombre_pais").alias("nombre_pais"),
        "continente", "region", "capital", "poblacion", "tasa_de_envejecimiento")
