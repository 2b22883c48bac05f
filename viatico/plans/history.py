"""Every state that the warehouse went through as cost documents and prices arrived.

A country is in the warehouse from the moment that it has a cost document, a price document and
one ageing row.  At any moment the newest documents that have arrived count.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from viatico.operators.sequences import RANGE, carried, in_ranges, within
from viatico.plans import corrections, revisions
from viatico.plans.schemas import COST_COLUMNS, INTEGRATED_COLUMNS, PRICE_KEY
from viatico.session import Workspace
from viatico.sinks.snapshots import new_run_id, write_snapshot

log = logging.getLogger(__name__)

COST_FIELDS = ["continente", "region", "capital", "poblacion", *COST_COLUMNS]


def arrivals(cost_documents: DataFrame, price_documents: DataFrame) -> DataFrame:
    """For each country and moment, the documents that count from then on: ``cost``, ``price`` or both."""
    no_cost = F.lit(None).cast(cost_documents.select(F.struct("revised", "doc_line_id", *COST_FIELDS)).schema[0].dataType)
    no_price = F.lit(None).cast(price_documents.select(F.struct("resent", "file_id", "position", PRICE_KEY)).schema[0].dataType)
    both = (cost_documents.select("pais", "arrived_at", F.struct("revised", "doc_line_id", *COST_FIELDS).alias("c"), no_price.alias("p"))
            .unionByName(price_documents.select("pais", "arrived_at", no_cost.alias("c"),
                                                F.struct("resent", "file_id", "position", PRICE_KEY).alias("p"))))
    last = both.groupBy("pais", "arrived_at").agg(F.max("c").alias("c"), F.max("p").alias("p"))
    return last.select("pais", "arrived_at", F.when(F.col("c").isNotNull(), F.struct(*[f"c.{f}" for f in COST_FIELDS])).alias("cost"),
                       F.when(F.col("p").isNotNull(), F.struct(f"p.{PRICE_KEY}")).alias("price"))


def states(arrived: DataFrame, ws: Workspace, run_id: str, ranges: int | None = None) -> DataFrame:
    """When each country's cost and price fields changed, and what they were from then on."""
    documents = ["cost", "price"]
    stored = in_ranges(arrived, "pais", ["arrived_at"], ws, "warehouse_arrivals", run_id, ranges)
    known = carried(stored, "pais",
                    {f"last_{d}": F.max_by(d, F.when(F.col(d).isNotNull(), F.col("arrived_at"))) for d in documents},
                    {f"earlier_{d}": F.last(f"last_{d}", ignorenulls=True) for d in documents})
    sequence = within("pais", ["arrived_at"])
    current = known.select("pais", "arrived_at", RANGE, *[f"earlier_{d}" for d in documents], *[
        F.coalesce(F.last(d, ignorenulls=True).over(sequence), f"earlier_{d}").alias(d) for d in documents])
    before = [F.coalesce(F.lag(d).over(sequence), f"earlier_{d}").alias(f"before_{d}") for d in documents]
    same = F.col("cost").eqNullSafe(F.col("before_cost")) & F.col("price").eqNullSafe(F.col("before_price"))
    return (current.select("pais", "arrived_at", RANGE, *documents, *before)
            .where(F.col("cost").isNotNull() & F.col("price").isNotNull() & ~same)
            .select("pais", F.col("arrived_at").alias("valid_from"), RANGE, "cost.*", "price.*"))


def periods(changes: DataFrame) -> DataFrame:
    """Add ``valid_to``: when the country's next state began, NULL for the current one."""
    known = carried(changes, "pais", {"first": F.min("valid_from")}, {"next_range": F.last("first")}, backwards=True)
    following = F.lead("valid_from").over(within("pais", ["valid_from"]))
    return known.withColumn("valid_to", F.coalesce(following, "next_range")).drop("next_range")


def warehouse_history(cost_lines: DataFrame, cost_revisions: DataFrame, price_files: DataFrame, price_resends: DataFrame,
                      aging: DataFrame, ws: Workspace, ranges: int | None = None) -> DataFrame:
    """One row for each country and longest period in which none of its warehouse columns changed.

    Ageing rows hold at all times.  Countries with several are left out and listed, as are
    rejected cost lines and price documents with their reasons.
    """
    run_id = new_run_id()
    rates = aging.where("nombre_pais != ''").groupBy(F.col("nombre_pais").alias("pais")).agg(
        F.count("*").alias("rows"), F.max("tasa_de_envejecimiento").alias("tasa_de_envejecimiento"))
    rates = ws.spark.read.schema(rates.schema).parquet(write_snapshot(rates, ws, "aging_rates", run_id))
    repeated = write_snapshot(rates.where("rows > 1").select("pais", "rows"), ws, "repeated_aging_countries", run_id)
    log.info("countries left out for several ageing rows: %d, in %s", ws.spark.read.parquet(repeated).count(), repeated)

    lines = revisions.stored_lines(cost_lines, cost_revisions, ws, run_id)
    rejected = lines.where("outcome = 'rejected'").groupBy("reason").count().orderBy("reason").collect()
    log.info("rejected cost lines: %s", [tuple(r) for r in rejected])
    accepted = lines.where("outcome = 'accepted' and pais != ''")

    changes = states(arrivals(accepted, corrections.dated_prices(price_files, price_resends, ws, run_id)), ws, run_id, ranges)
    changes = ws.spark.read.schema(changes.schema).parquet(write_snapshot(changes, ws, "warehouse_changes", run_id))
    # A rate for each range, so that a country with many states is not joined by one task.
    here = changes.select("pais", RANGE).distinct().join(rates.where("rows = 1"), "pais")
    return periods(changes).join(here, ["pais", RANGE]).select(
        "pais", "valid_from", "valid_to", *[c for c in INTEGRATED_COLUMNS if c != "pais"])
