"""Revised cost documents: which one of a country counts, and what changed from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatico.operators.sequences import carried, in_ranges, within
from viatico.plans import costs
from viatico.plans.schemas import COST_COLUMNS
from viatico.session import Workspace
from viatico.sinks.snapshots import new_run_id, write_snapshot

# Later arrivals count; at the same moment a revision counts over an export, then the larger id.
ORDER = ["arrived_at", "revised", "doc_line_id"]


def accepted_documents(exports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Accepted, named cost documents of both tables, flattened, with their place in the order."""
    lines = exports.withColumn("revised", F.lit(False)).unionByName(revisions.withColumn("revised", F.lit(True)))
    return costs.cost_documents(lines, keep=ORDER).where("pais != ''")


def stored_lines(exports: DataFrame, revisions: DataFrame, ws: Workspace, run_id: str) -> DataFrame:
    """The lines of both tables, accepted or rejected, parsed once and stored."""
    lines = costs.staged_cost_lines(exports.withColumn("revised", F.lit(False)).unionByName(
        revisions.withColumn("revised", F.lit(True))), keep=["revised"])
    return ws.spark.read.schema(lines.schema).parquet(write_snapshot(lines, ws, "dated_cost_lines", run_id))


def newest(documents: DataFrame) -> DataFrame:
    """The last document of each country, whole; a grouped maximum, so no task holds a country."""
    fields = [c for c in documents.columns if c not in ORDER]
    return documents.groupBy("pais").agg(F.max_by(F.struct(*documents.columns), F.struct(*ORDER)).alias("d")).select(
        "d.doc_line_id", *[F.col(f"d.{c}").alias(c) for c in fields])


def history(documents: DataFrame, ws: Workspace, ranges: int | None = None) -> DataFrame:
    """Every document of each country in order, with the names of the costs that changed.

    The documents of a country with many of them are compared by several tasks.
    """
    stored = in_ranges(documents.select("pais", *ORDER, F.struct(*COST_COLUMNS).alias("costs")), "pais", ORDER, ws,
                       "cost_sequence", new_run_id(), ranges)
    known = carried(stored, "pais", {"documents": F.count("*"), "last": F.max_by("costs", F.struct(*ORDER))},
                    {"earlier": F.sum("documents"), "last_earlier": F.last("last")})
    sequence = within("pais", ORDER)
    before = F.coalesce(F.lag("costs").over(sequence), "last_earlier")
    changed = F.filter(F.array(*[
        F.when(before.isNotNull() & ~F.col("costs")[c].eqNullSafe(before[c]), F.lit(c)) for c in COST_COLUMNS]),
        lambda name: name.isNotNull())
    return known.select(
        "pais", (F.row_number().over(sequence) + F.coalesce("earlier", F.lit(0))).cast("bigint").alias("revision"),
        F.when(F.col("revised"), "cost_revisions").otherwise("cost_docs").alias("source"),
        "doc_line_id", "arrived_at", changed.alias("changed"))
