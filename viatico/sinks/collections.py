"""Document collections: the first document per ``_id`` wins, later repeats are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from viatico.functions import documents as J


def id_key(doc: Column, id_field: str = "_id") -> Column:
    """The document id as canonical JSON text (objects with sorted keys); NULL when absent."""
    return F.to_json(J.get(doc, id_field))


def first_per_id(docs: DataFrame, order: list[str], id_field: str = "_id") -> DataFrame:
    """Add ``status``: 'rejected' for a document whose id an earlier one (by ``order``) holds.

    The earliest position per id is found with a grouped ``min`` (partially aggregated
    before the shuffle, so a hot id costs one row per task), then joined back on the
    id.  Documents without an id are always 'loaded'.
    """
    keyed = docs.withColumn("_id_key", id_key(F.col("doc"), id_field))
    first = (keyed.where(F.col("_id_key").isNotNull())
             .groupBy("_id_key")
             .agg(F.min(F.struct(*order)).alias("_first")))
    # Documents without an id get a key each, so that they don't all meet in one task.
    own = F.concat(F.lit("no id "), F.xxhash64(*order).cast("string"))
    joined = keyed.withColumn("_id_key", F.coalesce("_id_key", own)).join(first, "_id_key", "left")
    is_first = F.col("_first").isNull() | (F.struct(*[F.col(c) for c in order]) == F.col("_first"))
    return joined.select(*docs.columns,
                         F.when(is_first, F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"))
