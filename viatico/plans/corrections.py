"""Price documents of all files sent so far, corrections included, and the newest of each country.

Resent files correct the price collection.  A document counts from the moment its file arrived;
of two that arrived together a correction counts over a first delivery, then the larger file
and position.  In a correction the last value of a repeated key counts, as senders append them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from viatico.functions import documents as J
from viatico.plans import extract
from viatico.plans.repeated_keys import last_value_counts
from viatico.plans.schemas import PRICE_KEY
from viatico.session import Workspace
from viatico.sinks.collections import first_per_id
from viatico.sinks.snapshots import Published, new_run_id, replace_table, write_snapshot
from viatico.sources.envelope import parse_files

log = logging.getLogger(__name__)

CURRENT_PRICES = "precios_vigentes"
ORDER = ["arrived_at", "resent", "file_id", "position"]


def _described(files: DataFrame, resent: bool) -> DataFrame:
    """Every document with country, price and why it is set aside; files without one give a row with the reason."""
    found = parse_files(files, keep=["file_id", "arrived_at"]).withColumnRenamed("status", "file_status").select(
        "file_id", "arrived_at", "file_status", F.posexplode_outer("documents").alias("position", "doc"))
    found = found.where("position is not null or file_status is not null")
    if not resent:
        found = first_per_id(found, ["file_id", "position"])
    fields = extract.price_fields(F.col("doc"))
    reason = F.coalesce(
        "file_status",
        F.lit(None) if resent else F.when(F.col("status") == "rejected", F.lit("repeated_id")),
        F.when(~J.is_object(F.col("doc")), F.lit("not_object")),
        fields["reason"])
    return found.select("file_id", F.col("position").cast("int").alias("position"), "arrived_at", F.lit(resent).alias("resent"),
                        fields["pais"].alias("pais"), fields[PRICE_KEY].alias(PRICE_KEY), reason.alias("reason"))


def dated_prices(files: DataFrame, resends: DataFrame, ws: Workspace, run_id: str | None = None) -> DataFrame:
    """Usable price documents of both tables: their ``ORDER`` columns, pais and price.

    Each file is parsed once, into stored tables that also keep unreadable files and documents
    set aside, with their reason.
    """
    run_id = run_id or new_run_id()
    stored = write_snapshot(_described(files, False), ws, "dated_prices", run_id)
    with last_value_counts(ws.spark):
        corrected = write_snapshot(_described(resends, True), ws, "dated_price_corrections", run_id)
    described = ws.spark.read.parquet(stored, corrected)
    rejected = described.where("reason is not null").groupBy("resent", "reason").count().orderBy("resent", "reason").collect()
    log.info("set aside, by correction and reason: %s; listed in %s and %s", [tuple(r) for r in rejected], stored, corrected)
    return described.where("reason is null").select(*ORDER, "pais", PRICE_KEY)


def newest_prices(documents: DataFrame) -> DataFrame:
    """The last price document of each country; its price may be NULL."""
    last = documents.groupBy("pais").agg(F.max(F.struct(*ORDER, PRICE_KEY)).alias("d"))
    return last.select("pais", f"d.{PRICE_KEY}", F.when(F.col("d.resent"), "price_resends").otherwise("bigmac_files").alias("source"),
                       "d.file_id", "d.position")


def apply_corrections(files: DataFrame, resends: DataFrame, ws: Workspace) -> Published:
    """Replace the table of current prices, one row per country."""
    run_id = new_run_id()
    return replace_table(newest_prices(dated_prices(files, resends, ws, run_id)), ws, CURRENT_PRICES, run_id)
