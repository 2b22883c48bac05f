"""Runnable jobs: each takes a session and the folder of raw landing tables.

Every job reads the raw tables from ``source_dir`` (Parquet files named
``cost_docs``, ``bigmac_files``, ``aging_rows`` and ``population_rows``), does its
work on Spark and returns a DataFrame.  Jobs that publish tables write them under
a workspace of their own inside the session's shared folder (see
:class:`viatico.session.Workspace`).  A load that fails its checks publishes
nothing and the job returns no rows; the reason is logged.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from viatico.operators.analytics import approx_distinct
from viatico.operators.quality import empty_like, row_counts as count_rows
from viatico.plans import (audits, corrections, costs, country_master as masters, country_sheets, document_schema as schemas,
                           estimates, extract as ex, history, integrate as integ, ledger, refresh, repeated_keys, reports,
                           revisions, segments, staging)
from viatico.plans.schemas import (AGING_SCHEMA, EXTRACT_COSTS_SCHEMA, POPULATION_SCHEMA, REVISED_WAREHOUSE_TABLE,
                                   WAREHOUSE_SCHEMA, WAREHOUSE_TABLE)
from viatico.session import Workspace
from viatico.sinks.records import read_records, write_records
from viatico.sinks.snapshots import LoadRejected, new_run_id, write_snapshot
from viatico.sources import landing
from viatico.sources.envelope import field_count, parse_files, scan_envelopes

log = logging.getLogger(__name__)


def _sources(spark: SparkSession, source_dir: str) -> refresh.Sources:
    return refresh.Sources(cost_lines=landing.cost_lines(spark, source_dir),
                           price_files=landing.price_files(spark, source_dir),
                           aging_cells=landing.aging_cells(spark, source_dir))


def _loaded_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = staging.price_documents(landing.price_files(spark, source_dir))
    return docs.where(F.col("status") == "loaded").select("file_id", "position", "doc")


def _checked_aging_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    sheet = staging.aging_sheet(landing.aging_cells(spark, source_dir))
    try:
        staging.check_key(sheet)
    except LoadRejected as err:
        log.warning("%s", err)
        return empty_like(spark, AGING_SCHEMA)
    return sheet.rows


def _extracts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (ex.extract_costs(landing.cost_lines(spark, source_dir)),
            ex.extract_prices(_loaded_prices(spark, source_dir)),
            ex.extract_aging(_checked_aging_rows(spark, source_dir)))


# --- staging ----------------------------------------------------------------------

def stage_aging_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed ageing table keyed by ``id_pais``; no rows when a key is NULL or repeated."""
    ws = Workspace.for_sources(spark, source_dir)
    sheet = staging.aging_sheet(landing.aging_cells(spark, source_dir))
    try:
        published = staging.load_sheet(sheet, ws)
    except LoadRejected as err:
        log.warning("%s", err)
        return empty_like(spark, AGING_SCHEMA)
    log.info("%s loaded with %d rows; per column %s", published.table, published.rows, published.counts)
    return spark.read.parquet(published.path)


def stage_population_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed population/cost table keyed by ``_id``; no rows when a key is NULL or repeated."""
    ws = Workspace.for_sources(spark, source_dir)
    sheet = staging.population_sheet(landing.population_cells(spark, source_dir))
    try:
        published = staging.load_sheet(sheet, ws)
    except LoadRejected as err:
        log.warning("%s", err)
        return empty_like(spark, POPULATION_SCHEMA)
    log.info("%s loaded with %d rows; per column %s", published.table, published.rows, published.counts)
    return spark.read.parquet(published.path)


def load_country_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of both sheets under common column names; no rows when a sheet fails its checks."""
    try:
        published = country_sheets.load_country_sheets(
            landing.aging_cells(spark, source_dir), landing.population_cells(spark, source_dir),
            Workspace.for_sources(spark, source_dir))
    except (LoadRejected, country_sheets.MissingColumns) as err:
        log.warning("%s", err)
        return empty_like(spark, country_sheets.COUNTRY_SCHEMA)
    return spark.read.parquet(published.path)


def load_price_collection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status (loaded / rejected) of every document the price files yield."""
    ws = Workspace.for_sources(spark, source_dir)
    load = staging.load_price_collection(landing.price_files(spark, source_dir), ws)
    log.info("price collection: %d documents loaded", load.collection.rows)
    log.info("unreadable price files: %s", write_snapshot(load.unreadable, ws, "unreadable_price_files", new_run_id()))
    snapshot = load.collection.path.rsplit("/status=loaded", 1)[0]
    return spark.read.schema("file_id bigint, position int, status string").parquet(snapshot)


def _staged_costs(spark: SparkSession, source_dir: str) -> staging.CostStaging:
    staged = staging.stage_cost_documents(landing.cost_lines(spark, source_dir), Workspace.for_sources(spark, source_dir))
    rejected = staged.quarantine.groupBy("collection", "reason").count().orderBy("collection", "reason").collect()
    log.info("cost lines: %d accepted, rejected by collection and reason: %s",
             staged.published.rows - sum(r["count"] for r in rejected), [tuple(r) for r in rejected])
    return staged


def stage_cost_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted cost documents staged by collection; rejects written to the quarantine."""
    return _staged_costs(spark, source_dir).accepted


# --- extracts -------------------------------------------------------------------------

def extract_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted cost documents flattened to country attributes and 12 daily costs; rejects are stored."""
    return _staged_costs(spark, source_dir).accepted.select(*EXTRACT_COSTS_SCHEMA.names)


def quarantine_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost lines set aside, with the first reason that applies, as stored in the quarantine."""
    return _staged_costs(spark, source_dir).quarantine


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected cost lines per collection and reason."""
    rejected = costs.rejected_lines(landing.cost_lines(spark, source_dir))
    return rejected.groupBy("collection", "reason").agg(F.count(F.lit(1)).alias("lines"))


def extract_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country and price per loaded price document; documents without a usable country are stored."""
    loaded = _loaded_prices(spark, source_dir)
    stored = write_snapshot(ex.price_rejects(loaded), Workspace.for_sources(spark, source_dir), "price_quarantine", new_run_id())
    log.info("price documents set aside: %d, in %s", spark.read.parquet(stored).count(), stored)
    return ex.extract_prices(loaded)


def price_doc_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price documents dropped for a blank country or quarantined for a non-text one."""
    return ex.price_rejects(_loaded_prices(spark, source_dir))


def extract_prices_columnar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price extract with one country column for the whole collection; no rows if ambiguous."""
    try:
        return ex.extract_prices_columnar(_loaded_prices(spark, source_dir))
    except ex.AmbiguousCountryColumn as err:
        log.warning("%s", err)
        return empty_like(spark, "file_id bigint, position int, pais string, precio_big_mac_usd double")


def extract_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named ageing rows with the name stripped for joining."""
    return ex.extract_aging(_checked_aging_rows(spark, source_dir))


# --- integration ----------------------------------------------------------------------

def join_costs_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every accepted cost document with every price document of its country."""
    prices = staging.load_price_collection(landing.price_files(spark, source_dir), Workspace.for_sources(spark, source_dir))
    return integ.join_costs_prices(_staged_costs(spark, source_dir).accepted, ex.extract_prices(prices.documents))


def integrate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 19 integrated columns, one row per (cost, price, ageing) triple of a country."""
    prices = staging.load_price_collection(landing.price_files(spark, source_dir), Workspace.for_sources(spark, source_dir))
    return integ.integrate(_staged_costs(spark, source_dir).accepted, ex.extract_prices(prices.documents),
                           ex.extract_aging(_checked_aging_rows(spark, source_dir)))


def _census(spark: SparkSession, source_dir: str) -> DataFrame:
    return integ.census(*_extracts(spark, source_dir))


def join_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return integ.funnel_frame(_census(spark, source_dir))


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return integ.repeated_keys(_census(spark, source_dir))


def unmatched_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.unmatched_countries(_census(spark, source_dir))


def name_variant_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.name_variant_matches(*_extracts(spark, source_dir))


# --- warehouse ------------------------------------------------------------------------

def full_refresh(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Publish the warehouse from the raw tables; no rows when a check fails."""
    ws = Workspace.for_sources(spark, source_dir)
    try:
        result = refresh.full_refresh(_sources(spark, source_dir), ws, run_ts)
    except LoadRejected as err:
        log.warning("%s; the previous %s stays published", err, WAREHOUSE_TABLE)
        return empty_like(spark, WAREHOUSE_SCHEMA)
    log.info("published %s: %d rows, funnel %s", result.warehouse.table, result.warehouse.rows,
             result.funnel.as_rows())
    return spark.read.parquet(result.warehouse.path)


def warehouse_latest_revision(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Publish the warehouse from each country's newest cost document; no rows when a check fails."""
    ws = Workspace.for_sources(spark, source_dir)
    try:
        published = refresh.latest_refresh(_sources(spark, source_dir), landing.cost_revisions(spark, source_dir), ws, run_ts)
    except LoadRejected as err:
        log.warning("%s; the previous %s stays published", err, REVISED_WAREHOUSE_TABLE)
        return empty_like(spark, WAREHOUSE_SCHEMA)
    return spark.read.parquet(published.path)


def cost_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's accepted cost documents in order, with the daily costs that changed."""
    return revisions.history(revisions.accepted_documents(
        landing.cost_lines(spark, source_dir), landing.cost_revisions(spark, source_dir)),
        Workspace.for_sources(spark, source_dir))


def apply_price_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest burger price of each country, corrections included, published as a table."""
    published = corrections.apply_corrections(landing.price_files(spark, source_dir), landing.price_resends(spark, source_dir),
                                              Workspace.for_sources(spark, source_dir))
    log.info("%s loaded with %d rows", published.table, published.rows)
    return spark.read.parquet(published.path)


def warehouse_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state that each country's warehouse row went through, with the period it was valid in."""
    return history.warehouse_history(
        landing.cost_lines(spark, source_dir), landing.cost_revisions(spark, source_dir), landing.price_files(spark, source_dir),
        landing.price_resends(spark, source_dir), ex.extract_aging(_checked_aging_rows(spark, source_dir)),
        Workspace.for_sources(spark, source_dir))


def country_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per country that any source names, spelling variants merged and gaps filled."""
    ws = Workspace.for_sources(spark, source_dir)
    population = stage_population_sheet(spark, source_dir)
    return masters.country_master(
        revisions.accepted_documents(landing.cost_lines(spark, source_dir), landing.cost_revisions(spark, source_dir)),
        corrections.dated_prices(landing.price_files(spark, source_dir), landing.price_resends(spark, source_dir), ws),
        ex.extract_aging(_checked_aging_rows(spark, source_dir)), population)


def destination_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spending level of each country of the warehouse, by its average daily costs."""
    return segments.spending_levels(warehouse_latest_revision(spark, source_dir))


def estimate_missing_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """An estimate of each daily cost that the warehouse lacks."""
    return estimates.missing_costs(warehouse_latest_revision(spark, source_dir))


def load_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every cost line, price document and ageing row of a load, and why."""
    return ledger.load_ledger(_sources(spark, source_dir), landing.cost_revisions(spark, source_dir),
                              Workspace.for_sources(spark, source_dir))


def sheet_vs_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries and fields on which the population sheet and the newest cost document disagree."""
    newest = revisions.newest(revisions.accepted_documents(
        landing.cost_lines(spark, source_dir), landing.cost_revisions(spark, source_dir)))
    return ledger.sheet_differences(stage_population_sheet(spark, source_dir), newest)


def price_file_repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of price files that repeat a key, as they load if the last value counts."""
    return repeated_keys.documents_of_repeating_files(
        landing.price_files(spark, source_dir), landing.price_resends(spark, source_dir),
        Workspace.for_sources(spark, source_dir))


def warehouse_json_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish, export the warehouse as JSON records and read them back with its schema."""
    published = full_refresh(spark, source_dir)
    ws = Workspace.for_sources(spark, source_dir)
    location = write_records(published, ws.path("exports", WAREHOUSE_TABLE, f"run={new_run_id()}"))
    return read_records(spark, location, WAREHOUSE_SCHEMA)


INPUTS = "viatico.inputs"


def _warehouse(spark: SparkSession, source_dir: str, publish: bool = False) -> DataFrame:
    """The published warehouse, refreshed first if asked or if it comes from other input files.

    When the refresh is refused this is the last good table, or no rows if there is none.
    """
    table = Workspace.for_sources(spark, source_dir).table(WAREHOUSE_TABLE)
    inputs = landing.fingerprint(spark, source_dir, ["cost_docs", "bigmac_files", "aging_rows"])

    def exists() -> bool:
        return spark.catalog.tableExists(table.replace("`", ""))

    if publish or not exists() or spark.sql(f"SHOW TBLPROPERTIES {table} ('{INPUTS}')").first()["value"] != inputs:
        if not full_refresh(spark, source_dir).isEmpty():
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{INPUTS}' = '{inputs}')")
    return spark.table(table) if exists() else empty_like(spark, WAREHOUSE_SCHEMA)


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse and give its four brief reports, as one row per report row and measure."""
    return reports.all_brief_reports(_warehouse(spark, source_dir, publish=True))


def cost_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether burger price and lodging, ageing and entertainment, ageing and low cost rise together."""
    return reports.relationships(_warehouse(spark, source_dir))


def price_vs_lodging(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_vs_lodging(_warehouse(spark, source_dir))


def price_vs_lodging_brief(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_vs_lodging_brief(_warehouse(spark, source_dir))


def aging_vs_entertainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.aging_vs_entertainment(_warehouse(spark, source_dir))


def aging_vs_entertainment_brief(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.aging_vs_entertainment_brief(_warehouse(spark, source_dir))


def cheapest_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cheapest_destinations(_warehouse(spark, source_dir))


def cheapest_destinations_brief(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cheapest_destinations_brief(_warehouse(spark, source_dir))


def continent_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.continent_summary(_warehouse(spark, source_dir))


def continent_summary_brief(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.continent_summary_brief(_warehouse(spark, source_dir))


def approx_daily_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_cost_quantiles(_warehouse(spark, source_dir))


# --- sources and profiles -------------------------------------------------------------

def json_envelope_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document a price file yields, with its number of top-level fields."""
    docs = scan_envelopes(landing.price_files(spark, source_dir))
    return docs.select("file_id", "position", field_count(F.col("doc")).alias("fields"))


def manifest_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest status of every listed price file: loaded, empty, missing or unreadable."""
    parsed = parse_files(landing.price_files(spark, source_dir), keep=["file_id", "file_name"])
    n = F.coalesce(F.size("documents"), F.lit(0))
    status = F.coalesce(F.col("status"), F.when(n == 0, F.lit("empty")).otherwise(F.lit("loaded")))
    manifest = parsed.select("file_id", "file_name", status.alias("status"), "error",
                             F.when(status == "loaded", n).otherwise(F.lit(0)).cast("bigint").alias("documents"))
    ws = Workspace.for_sources(spark, source_dir)
    written = write_snapshot(manifest, ws, "price_manifest", new_run_id())
    log.info("manifest with the error of each unreadable file: %s", written)
    return spark.read.schema(manifest.schema).parquet(written).select("file_id", "status", "documents")


def collection_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.collection_scan(landing.cost_lines(spark, source_dir))


def field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.document_field_profile(landing.cost_lines(spark, source_dir), _loaded_prices(spark, source_dir))


def document_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field of the cost and price documents, at any depth, with its types."""
    lines = audits.well_formed_objects(landing.cost_lines(spark, source_dir)).select("collection", F.col("body").alias("text"))
    prices = _loaded_prices(spark, source_dir).select(F.lit("big_mac").alias("collection"), F.to_json("doc").alias("text"))
    return schemas.document_schema(lines.unionByName(prices))


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each raw table, each cost collection and the loaded price collection."""
    tables = {name: landing.read_landing(spark, source_dir, name) for name in landing.LANDING_TABLES}
    per_collection = audits.collection_counts(tables["cost_docs"])
    loaded = count_rows(spark, {"big_mac": _loaded_prices(spark, source_dir)})
    return count_rows(spark, tables).unionByName(per_collection).unionByName(loaded)


def _sheet_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    aging = staging.aging_sheet(landing.aging_cells(spark, source_dir))
    population = staging.population_sheet(landing.population_cells(spark, source_dir))
    return aging.profile.unionByName(population.profile)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sheet_profiles(spark, source_dir).select("table", "column", "nulls")


def cast_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sheet_profiles(spark, source_dir).where("typed").select("table", "column", "failures")


# --- cost-line audits -------------------------------------------------------------------

def _costs_with_collection(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.cost_documents(landing.cost_lines(spark, source_dir), keep=["doc_line_id", "collection"])


def repeated_cost_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.repeated_cost_countries(_costs_with_collection(spark, source_dir))


def repeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.repeated_documents(landing.cost_lines(spark, source_dir))


def cost_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.cost_file_audit(landing.cost_lines(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_arrivals(landing.cost_lines(spark, source_dir))


def continent_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.continent_mismatches(_costs_with_collection(spark, source_dir))


def approx_distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    named = _costs_with_collection(spark, source_dir).where(F.col("pais") != F.lit(""))
    return approx_distinct(named, "collection", "pais", rsd=0.01, name="countries_estimate")

