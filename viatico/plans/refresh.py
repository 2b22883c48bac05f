"""The full refresh: stage, extract, integrate, check and publish the warehouse.

Checks run on per-country counts before the integration is built, so a country
repeated thousands of times is caught without materialising its multiplied rows.
The warehouse is written as a new snapshot and the catalog table is switched only
after the written rows are counted; a failed refresh leaves the previous table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from viatico.functions.columns import conform_schema, load_stamp, run_timestamp
from viatico.plans import extract, integrate as integ, revisions, staging
from viatico.plans.schemas import REVISED_WAREHOUSE_TABLE, WAREHOUSE_SCHEMA, WAREHOUSE_TABLE
from viatico.session import Workspace
from viatico.sinks.snapshots import LoadRejected, Published, new_run_id, switch_table, write_snapshot

log = logging.getLogger(__name__)


@dataclass
class Sources:
    """The raw inputs of one refresh."""
    cost_lines: DataFrame
    price_files: DataFrame
    aging_cells: DataFrame


@dataclass
class RefreshResult:
    warehouse: Published
    funnel: integ.Funnel
    quarantine: DataFrame        # cost lines set aside, with reason
    rejected_prices: DataFrame   # price documents whose _id an earlier one holds
    unreadable_files: DataFrame  # price files that are not valid JSON


def check_integration(census_df: DataFrame, ws: Workspace, run_id: str, sample: int = 20) -> integ.Funnel:
    """Funnel counts; raise :class:`LoadRejected` on an empty result or a repeated country.

    The error names up to ``sample`` repeated countries and the folder that lists them all.
    """
    f = integ.funnel(census_df)
    if f.integrated == 0:
        raise LoadRejected(WAREHOUSE_TABLE, "no country is present in all three sources")
    if f.repeated_keys:
        listed = write_snapshot(integ.repeated_keys(census_df), ws, "repeated_countries", run_id)
        bad = ws.spark.read.parquet(listed).orderBy(F.desc("rows"), "pais").limit(sample).collect()
        raise LoadRejected(WAREHOUSE_TABLE, f"{f.repeated_keys} repeated pais (all in {listed})",
                           [(r.pais, r.rows) for r in bad])
    return f


def warehouse_rows(integrated: DataFrame, run_ts: datetime) -> DataFrame:
    """The integrated rows, stamped and fitted to the 20 warehouse columns."""
    return conform_schema(integrated.withColumn("ultima_actualizacion", load_stamp(run_ts)), WAREHOUSE_SCHEMA)


def publish_warehouse(costs: DataFrame, prices: DataFrame, aging: DataFrame, ws: Workspace,
                      run_ts: datetime, run_id: str, name: str = WAREHOUSE_TABLE) -> tuple[Published, integ.Funnel]:
    """Check the per-country counts, then write, count and switch the warehouse snapshot."""
    census_df = integ.census(costs, prices, aging)
    census_df = ws.spark.read.schema(census_df.schema).parquet(write_snapshot(census_df, ws, f"{name}_census", run_id))
    f = check_integration(census_df, ws, run_id)
    log.info("funnel %s", f.as_rows())
    rows = warehouse_rows(integ.integrate(costs, prices, aging, census_df), run_ts)
    location = write_snapshot(rows, ws, name, run_id)
    written = ws.spark.read.parquet(location).count()
    if written != f.integrated:
        raise LoadRejected(name, f"wrote {written} rows, expected {f.integrated}")
    table = ws.table(name)
    switch_table(ws.spark, table, location, rows.schema)
    return Published(table=table, path=location, rows=written, counts=dict(f.as_rows())), f


def full_refresh(sources: Sources, ws: Workspace, run_ts: datetime | None = None) -> RefreshResult:
    """Stage every source, integrate, check and publish one stamped row per country."""
    run_ts = run_timestamp(run_ts)
    run_id = f"{run_ts.strftime('%Y%m%dT%H%M%S')}_{new_run_id()}"
    aging_pub = staging.load_sheet(staging.aging_sheet(sources.aging_cells), ws, run_id)
    prices_load = staging.load_price_collection(sources.price_files, ws, run_id)
    cost_stage = staging.stage_cost_documents(sources.cost_lines, ws, run_id)
    write_snapshot(extract.price_rejects(prices_load.documents), ws, "price_quarantine", run_id)
    published, f = publish_warehouse(
        cost_stage.accepted, extract.extract_prices(prices_load.documents),
        extract.extract_aging(ws.spark.read.parquet(aging_pub.path)), ws, run_ts, run_id)
    return RefreshResult(
        warehouse=published,
        funnel=f,
        quarantine=cost_stage.quarantine,
        rejected_prices=prices_load.rejected,
        unreadable_files=prices_load.unreadable,
    )


def latest_refresh(sources: Sources, cost_revisions: DataFrame, ws: Workspace,
                   run_ts: datetime | None = None) -> Published:
    """Publish the warehouse from the newest accepted cost document of each country.

    Countries with several documents are published once instead of failing the key check,
    in a table of their own, so reports on the plain refresh are not mixed with them.
    Rejected lines of both tables are kept under ``quarantine`` with their reasons.
    """
    run_ts = run_timestamp(run_ts)
    run_id = f"{run_ts.strftime('%Y%m%dT%H%M%S')}_{new_run_id()}"
    aging_pub = staging.load_sheet(staging.aging_sheet(sources.aging_cells), ws, run_id)
    prices = staging.load_price_collection(sources.price_files, ws, run_id)
    lines = revisions.stored_lines(sources.cost_lines, cost_revisions, ws, run_id)
    write_snapshot(lines.where("outcome = 'rejected'").select("doc_line_id", "collection", "file_name", "reason"),
                   ws, "cost_quarantine", run_id)
    write_snapshot(extract.price_rejects(prices.documents), ws, "price_quarantine", run_id)
    newest = revisions.newest(lines.where("outcome = 'accepted' and pais != ''").select(*revisions.ORDER, *integ.COST_SIDE))
    newest = ws.spark.read.schema(newest.schema).parquet(write_snapshot(newest, ws, "newest_costs", run_id))
    return publish_warehouse(newest, extract.extract_prices(prices.documents),
                             extract.extract_aging(ws.spark.read.parquet(aging_pub.path)), ws, run_ts, run_id,
                             REVISED_WAREHOUSE_TABLE)[0]
