"""What became of each record of a warehouse load, and where the sources disagree."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, functions as F

from viatico.functions import documents as J
from viatico.functions.columns import missing_to_null
from viatico.functions.text import strip_key
from viatico.plans import costs, extract
from viatico.plans.refresh import Sources
from viatico.plans.revisions import ORDER
from viatico.session import Workspace
from viatico.sinks.collections import first_per_id
from viatico.sinks.snapshots import new_run_id, write_snapshot
from viatico.sources.envelope import INVALID, parse_files

log = logging.getLogger(__name__)

LEDGER_TABLE = "load_ledger"
# Fields that the population sheet and the cost documents both state.
SHARED_FIELDS = ["poblacion", "costo_bajo_hospedaje", "costo_promedio_comida", "costo_bajo_transporte",
                 "costo_promedio_entretenimiento"]


def _record(kind: str, source: Column, record_id: str, position: Column, reason: Column, pais: Column,
            place: Column) -> list[Column]:
    return [F.lit(kind).alias("kind"), source.alias("source"), F.col(record_id).cast("bigint").alias("id"),
            position.cast("int").alias("position"), reason.cast("string").alias("reason"), pais.alias("pais"),
            place.alias("place")]


def _cost_records(exports: DataFrame, revised: DataFrame) -> DataFrame:
    lines = exports.withColumn("revised", F.lit(False)).unionByName(revised.withColumn("revised", F.lit(True)))
    classified = costs.classify_lines(lines, keep=ORDER)
    source = F.when(F.col("revised"), "cost_revisions").otherwise("cost_docs")
    return classified.select(*_record("cost", source, "doc_line_id", F.lit(None), F.col("reason"),
                                      costs.cost_fields(F.col("doc"))["pais"], F.struct(*ORDER)))


def _price_records(files: DataFrame, no_place: Column) -> DataFrame:
    parsed = parse_files(files, keep=["file_id"])
    listed = parsed.select("file_id", F.col("status").alias("file_status"), "error",
                           F.posexplode_outer("documents").alias("position", "doc"))
    known = first_per_id(listed.where("position is not null or file_status = 'unreadable'"), ["file_id", "position"])
    fields = extract.price_fields(F.col("doc"))
    reason = (F.when(F.col("file_status") == "unreadable",
                     F.when(F.col("error") == INVALID, "not_json").otherwise("repeated_key"))
              .when(F.col("status") == "rejected", "repeated_id")
              .when(~F.coalesce(J.is_object(F.col("doc")), F.lit(False)) | (fields["reason"] == "bad_country"),
                    "bad_country"))
    return known.select(*_record("price", F.lit("bigmac_files"), "file_id", F.col("position"), reason,
                                 fields["pais"], no_place))


def _aging_records(cells: DataFrame, no_place: Column) -> DataFrame:
    pais = F.coalesce(strip_key(missing_to_null(F.col("nombre_pais"))), F.lit(""))
    return cells.select(*_record("aging", F.lit("aging_rows"), "line_id", F.lit(None), F.lit(None), pais, no_place))


def load_ledger(sources: Sources, cost_revisions: DataFrame, ws: Workspace) -> DataFrame:
    """Outcome of every record: (source, id, position, outcome, reason).

    A record is rejected (with its reason), blank (no country), superseded (an older cost
    document of its country), unmatched (its country is not left in all three sources) or
    integrated.  The ledger is written by outcome, so its rejected part is the quarantine
    of the load, and its counts are logged.  Texts are parsed before the first write only;
    countries are reduced to one row each before they are joined back.
    """
    run_id = new_run_id()
    cost_records = _cost_records(sources.cost_lines, cost_revisions)
    no_place = F.lit(None).cast(cost_records.schema["place"].dataType)
    records = (cost_records.unionByName(_price_records(sources.price_files, no_place))
               .unionByName(_aging_records(sources.aging_cells, no_place)))
    stored = ws.spark.read.schema(records.schema).parquet(write_snapshot(records, ws, "load_records", run_id))

    named = stored.where("reason is null and pais != ''")
    newest = (named.where("kind = 'cost'").groupBy("pais").agg(F.max("place").alias("place"))
              .withColumn("newest", F.lit(True)))
    marked = stored.join(newest, ["pais", "place"], "left")
    counts = F.col("reason").isNull() & (F.col("pais") != "") & (F.col("newest") | (F.col("kind") != "cost"))
    everywhere = (marked.where(counts).groupBy("pais")
                  .agg(*[F.bool_or(F.col("kind") == kind).alias(kind) for kind in ("cost", "price", "aging")])
                  .where("cost and price and aging").select("pais", F.lit(True).alias("everywhere")))
    outcome = (F.when(F.col("reason").isNotNull(), "rejected").when(F.col("pais") == "", "blank")
               .when((F.col("kind") == "cost") & F.col("newest").isNull(), "superseded")
               .when(F.col("everywhere").isNull(), "unmatched").otherwise("integrated"))
    ledger = marked.join(everywhere, "pais", "left").select("source", "id", "position", outcome.alias("outcome"), "reason")
    written = ws.spark.read.schema(ledger.schema).parquet(
        write_snapshot(ledger, ws, LEDGER_TABLE, run_id, partition_by=["outcome"])).select(*ledger.columns)
    totals = written.groupBy("source", "outcome").count().orderBy("source", "outcome").collect()
    log.info("records of the load: %s", [tuple(r) for r in totals])
    return written


def sheet_differences(sheet: DataFrame, documents: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Each field on which a row of the population sheet and its country's document disagree.

    Two values agree within ``tolerance``, as the sheet holds whole numbers; a value and a
    missing one disagree.  Countries match as exact text, stripped; ``documents`` has one
    row each.
    """
    named = sheet.withColumn("pais", strip_key("pais")).where("pais != ''").alias("s")
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"s.{f}").cast("double").alias("sheet_value"),
                                F.col(f"d.{f}").alias("document_value")) for f in SHARED_FIELDS])
    compared = named.join(documents.alias("d"), "pais").select("_id", "pais", F.inline(fields))
    apart = F.abs(F.col("sheet_value") - F.col("document_value")) > tolerance
    return compared.where(F.coalesce("sheet_value", "document_value").isNotNull() & F.coalesce(apart, F.lit(True)))
