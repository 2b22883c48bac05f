"""Staging: typed sheets, the price collection and the parsed cost documents.

Every loader checks before it writes and writes a new snapshot, so a rejected load
never disturbs the table that is already published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F, types as T

from viatico.functions.columns import (
    MISSING_TOKENS, convert, missing_to_null, normalize_headers,
)
from viatico.operators.quality import key_violations
from viatico.plans import costs
from viatico.plans.schemas import AGING_SCHEMA, AGING_TABLE, POPULATION_SCHEMA, POPULATION_TABLE, PRICE_COLLECTION
from viatico.session import Workspace
from viatico.sinks.collections import first_per_id
from viatico.sinks.snapshots import (
    LoadRejected, Published, new_run_id, replace_table, switch_table, write_snapshot,
)
from viatico.sources.envelope import parse_files, scan_envelopes


@dataclass
class TypedSheet:
    """A sheet converted to its declared types, before any key check."""
    table: str
    key: str
    rows: DataFrame          # typed rows, missing tokens and failed casts as NULL
    profile: DataFrame       # (table, column, nulls, failures) for every declared column


def type_sheet(cells: DataFrame, schema: T.StructType, table: str, key: str,
               required: bool, tokens: list[str] = MISSING_TOKENS) -> TypedSheet:
    """Normalise headers, map missing tokens to NULL and convert each cell to its type.

    With ``required`` every declared column must be in the sheet; otherwise absent
    columns are all NULL.  ``profile`` counts NULLs and cast failures (cells holding
    a value that does not convert) in one aggregation.
    """
    cells = normalize_headers(cells)
    absent = [f.name for f in schema.fields if f.name not in cells.columns]
    if required and absent:
        raise ValueError(f"sheet for {table} lacks columns {absent}")
    typed, failed = [], []
    for f in schema.fields:
        if f.name in cells.columns:
            text = missing_to_null(F.col(f"`{f.name}`"), tokens)
            value = convert(text, f.dataType)
            typed.append(value.alias(f.name))
            failed.append((text.isNotNull() & value.isNull()).alias(f"_fail_{f.name}"))
        else:
            typed.append(F.lit(None).cast(f.dataType).alias(f.name))
            failed.append(F.lit(False).alias(f"_fail_{f.name}"))
    wide = cells.select(*typed, *failed)
    rows = wide.select(*[f.name for f in schema.fields])
    stats = wide.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}") for f in schema.fields],
                     *[F.count_if(F.col(f"_fail_{f.name}")).alias(f"f_{f.name}") for f in schema.fields])
    profile = stats.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(f.name).alias("column"),
                 F.col(f"n_{f.name}").cast("bigint").alias("nulls"),
                 F.col(f"f_{f.name}").cast("bigint").alias("failures"),
                 F.lit(not isinstance(f.dataType, T.StringType)).alias("typed"))
        for f in schema.fields])).alias("p")).select("p.*")
    return TypedSheet(table=table, key=key, rows=rows, profile=profile)


def aging_sheet(cells: DataFrame) -> TypedSheet:
    """The ageing sheet: all seven columns required, keyed by ``id_pais``."""
    return type_sheet(cells, AGING_SCHEMA, AGING_TABLE, "id_pais", required=True)


def population_sheet(cells: DataFrame) -> TypedSheet:
    """The population/cost sheet: absent columns load as NULL, keyed by ``_id``."""
    return type_sheet(cells, POPULATION_SCHEMA, POPULATION_TABLE, "_id", required=False)


def check_key(sheet: TypedSheet, sample: int = 20) -> list:
    """Raise :class:`LoadRejected` when a key is NULL or repeated; else return the profile rows.

    The key check and the NULL / cast-failure profile are computed by one job: the
    up-to-``sample`` violating keys and the profile are two branches of a union.
    """
    bad = (key_violations(sheet.rows, sheet.key).limit(sample)
           .select(F.lit("key").alias("kind"), F.col(sheet.key).cast("string").alias("column"),
                   F.col("rows").alias("nulls"), F.lit(None).cast("bigint").alias("failures")))
    profile = sheet.profile.select(F.lit("profile").alias("kind"), "column", "nulls", "failures")
    result = bad.unionByName(profile).collect()
    violations = [(r.column, r.nulls) for r in result if r.kind == "key"]
    if violations:
        raise LoadRejected(sheet.table, f"NULL or repeated {sheet.key}", violations)
    return [r for r in result if r.kind == "profile"]


def load_sheet(sheet: TypedSheet, ws: Workspace, run_id: str | None = None) -> Published:
    """Reject a NULL or repeated key before writing; then replace the table and count it.

    All keys that a load was rejected for are written to the table's ``_bad_keys`` folder.
    """
    run_id = run_id or new_run_id()
    try:
        profile = check_key(sheet)
    except LoadRejected as err:
        bad = write_snapshot(key_violations(sheet.rows, sheet.key), ws, f"{sheet.table}_bad_keys", run_id)
        raise LoadRejected(sheet.table, f"{err.reason} (all in {bad})", err.sample) from None
    published = replace_table(sheet.rows, ws, sheet.table, run_id)
    published.counts = {r.column: {"nulls": r.nulls, "failures": r.failures} for r in profile}
    return published


# --- price collection -----------------------------------------------------------

def price_documents(files: DataFrame) -> DataFrame:
    """Every document the price files yield, with ``status`` loaded / rejected.

    Columns: file_id, position, doc (variant), status.
    """
    docs = scan_envelopes(files, keep=["file_id"])
    return first_per_id(docs, order=["file_id", "position"])


@dataclass
class PriceLoad:
    collection: Published
    documents: DataFrame     # the loaded collection, read back
    rejected: DataFrame      # documents whose _id an earlier one holds
    unreadable: DataFrame    # files whose body is not valid JSON, with the error


def load_price_collection(files: DataFrame, ws: Workspace, run_id: str | None = None) -> PriceLoad:
    """Unwrap every file, keep the first document per ``_id`` and replace the collection.

    Files are parsed once and their documents stored, as those of an ``_id`` are compared.  They are
    written again partitioned by status; the collection table points at the ``status=loaded`` part.  Missing and empty files contribute
    nothing; the other files' documents still load.
    """
    run_id = run_id or new_run_id()
    scanned = scan_envelopes(files, keep=["file_id"])
    scanned = ws.spark.read.schema(scanned.schema).parquet(write_snapshot(scanned, ws, "price_documents", run_id))
    docs = first_per_id(scanned, order=["file_id", "position"])
    location = write_snapshot(docs, ws, PRICE_COLLECTION, run_id, partition_by=["status"])
    loaded_path = f"{location}/status=loaded"
    spark = ws.spark
    everything = spark.read.schema(docs.schema).parquet(location)
    stored = docs.drop("status").schema
    if everything.where(F.col("status") == "loaded").isEmpty():
        spark.createDataFrame([], stored).write.mode("errorifexists").parquet(loaded_path)
    table = ws.table(PRICE_COLLECTION)
    switch_table(spark, table, loaded_path, stored)
    documents = spark.read.schema(stored).parquet(loaded_path)
    parsed = parse_files(files, keep=["file_id", "file_name"])
    unreadable = parsed.where(F.col("status") == "unreadable").select("file_id", "file_name", "error")
    return PriceLoad(collection=Published(table=table, path=loaded_path, rows=documents.count()),
                     documents=documents,
                     rejected=everything.where(F.col("status") == "rejected").select("file_id", "position"),
                     unreadable=unreadable)


# --- cost documents ---------------------------------------------------------------

@dataclass
class CostStaging:
    published: Published
    accepted: DataFrame      # rows of the cost extract plus collection and arrived_at
    quarantine: DataFrame    # doc_line_id, collection, file_name, reason


STAGED_COST_COLUMNS = ["doc_line_id", "collection", "arrived_at", "pais", "continente", "region", "capital",
                       "poblacion", *costs.COST_PATHS]


def stage_cost_documents(lines: DataFrame, ws: Workspace, run_id: str | None = None) -> CostStaging:
    """Parse the cost lines once; write accepted and quarantined lines in one pass.

    The snapshot is partitioned by outcome and collection, so the accepted staging
    table and the quarantine are two partition-pruned reads of the same write.
    """
    staged = costs.staged_cost_lines(lines)
    published = replace_table(staged, ws, "cost_lines", run_id, partition_by=["outcome", "collection"])
    snapshot = ws.spark.read.schema(staged.schema).parquet(published.path)
    accepted = snapshot.where(F.col("outcome") == "accepted").select(*STAGED_COST_COLUMNS)
    quarantine = snapshot.where(F.col("outcome") == "rejected").select(
        "doc_line_id", "collection", "file_name", "reason")
    return CostStaging(published=published, accepted=accepted, quarantine=quarantine)
