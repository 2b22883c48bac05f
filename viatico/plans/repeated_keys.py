"""Price files whose objects repeat a key, read so that the last value counts.

Senders correct a file by appending the new value instead of replacing the old one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from viatico.functions import documents as J
from viatico.plans import extract
from viatico.plans.schemas import PRICE_KEY
from viatico.session import Workspace
from viatico.sinks.collections import first_per_id
from viatico.sinks.snapshots import new_run_id, write_snapshot
from viatico.sources.envelope import parse_files
from viatico.sources.landing import spread

_ALLOW = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def last_value_counts(spark: SparkSession) -> Iterator[None]:
    """Within this block the session's JSON parser takes the last value of a repeated key.

    Plans must also run within it, as Spark reads the setting when it optimizes them.
    """
    before = spark.conf.get(_ALLOW)
    spark.conf.set(_ALLOW, "true")
    try:
        yield
    finally:
        spark.conf.set(_ALLOW, before)


def _repeats_a_key(body: Column, doc: Column) -> Column:
    """Whether valid JSON text repeats a key: it has no parse that forbids that, and is not just too large."""
    elements = F.filter(F.from_json(body, "array<string>", J.STRICT), lambda x: x.rlike(r"^\s*[\[{]"))
    too_large = F.startswith(F.ltrim(body), F.lit("[")) & ~F.exists(elements, lambda x: F.try_parse_json(x).isNull())
    return F.when(doc.isNull(), J.is_strict_json(body) & ~F.coalesce(too_large, F.lit(False))).otherwise(F.lit(False))


def documents_of_repeating_files(files: DataFrame, resends: DataFrame, ws: Workspace) -> DataFrame:
    """Documents of the files of both tables that repeat a key, with country, price and status.

    Repeats are judged over the documents of all valid files, ``files`` before ``resends``.
    A file that yields no document gives one row without position.
    """
    both = files.select("file_id", "body", F.lit(False).alias("resent")).unionByName(
        resends.select("file_id", "body", F.lit(True).alias("resent")))
    run_id = new_run_id()
    parsed = J.parse_once(spread(both), "body", keep=["resent", "file_id", "body"])
    repeating = parsed.where(_repeats_a_key(F.col("body"), F.col("doc"))).select("resent", "file_id")

    with last_value_counts(ws.spark):
        documents = parse_files(both, keep=["resent", "file_id"]).select(
            "resent", "file_id", F.posexplode("documents").alias("position", "doc"))
        location = write_snapshot(documents, ws, "price_documents_last_value", run_id)
    known = first_per_id(ws.spark.read.schema(documents.schema).parquet(location), ["resent", "file_id", "position"])

    fields = extract.price_fields(F.col("doc"))
    readable = J.is_object(F.col("doc")) & F.coalesce(fields["reason"] != "bad_country", F.lit(True))
    described = known.select("resent", "file_id", "position", "status", F.when(readable, fields["pais"]).alias("pais"),
                             F.when(J.is_object(F.col("doc")), fields[PRICE_KEY]).alias(PRICE_KEY))
    return repeating.join(described, ["resent", "file_id"], "left").select(
        F.when(F.col("resent"), "price_resends").otherwise("bigmac_files").alias("source"), "file_id", "position",
        "status", "pais", PRICE_KEY)
