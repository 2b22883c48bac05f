"""Operators over parsed documents: field resolution and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from viatico.functions import documents as J


def resolve_text(doc: Column, spellings: list[str], default: str | None = "") -> Column:
    """Text of the first present spelling; ``default`` when none is present.

    A present JSON null gives NULL, not the default.
    """
    value = J.first_present(doc, spellings, None)
    return F.when(value.isNull(), F.lit(default)).otherwise(J.as_text(value))


def resolve_double(doc: Column, spellings: list[str]) -> Column:
    """Number of the first present spelling as double; NULL when absent or null."""
    return J.as_double(J.first_present(doc, spellings, None))


def split_quarantine(df: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) on whether ``reason`` is NULL."""
    return df.where(F.col(reason).isNull()), df.where(F.col(reason).isNotNull())


def top_level_fields(body: Column, drop: list[str] = ("_id",)) -> Column:
    """Top-level keys of a JSON object in text order, without the ``drop`` keys."""
    keys = F.json_object_keys(body)
    return F.filter(keys, lambda k: ~k.isin(list(drop)))
