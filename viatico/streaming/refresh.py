"""Keep the warehouse current as cost lines and price files arrive.

Cost lines and price files are read as file streams and unioned into one arrival
stream.  Each micro-batch parses only what it brought, into the received tables, which are
partitioned by a hash of the country.  Then only the buckets of countries that it touched are
joined again.  The others keep the files that an earlier batch wrote for them.

A country is touched by a line or a price document of its own.  A price document also
touches the country of any other document with its ``_id``, as only the first of them counts.
A change of the ageing sheet, which is read whole, touches all countries.

The warehouse is a view of the buckets' current files that adds the time of the refresh, so
one statement publishes a refresh.  Countries that would be repeated are counted, never
joined; while there is one, the last good view stays.

Each attempt at a micro-batch writes to a folder of its own, and only a batch's last
attempt is read, so a replay after a failure changes nothing.  A batch that a failed check kept
from being joined is joined with the next one.
"""

from __future__ import annotations

import logging
import time
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from viatico.functions.columns import run_timestamp
from viatico.plans import costs, extract, integrate as integ, staging
from viatico.plans.schemas import AGING_TABLE, INTEGRATED_SCHEMA, PRICE_KEY, WAREHOUSE_TABLE
from viatico.plans.staging import STAGED_COST_COLUMNS
from viatico.session import Workspace
from viatico.sinks.collections import id_key
from viatico.sinks.snapshots import LoadRejected, Published
from viatico.sources.envelope import scan_envelopes

log = logging.getLogger(__name__)

RECEIVED_COSTS = "received_costs"
RECEIVED_PRICES = "received_price_documents"
STATE = "warehouse_buckets"
BUCKETS = 16

PRICE_FIELDS = f"file_id long, position int, id string, pais string, {PRICE_KEY} double, reason string, bucket int"
STATE_FIELDS = "bucket int, rows string, census string, countries long, repeated long, sheet long"


def bucket_of(country: str) -> Column:
    """The bucket that a country's rows are kept in."""
    return F.pmod(F.xxhash64(F.coalesce(country, F.lit(""))), F.lit(BUCKETS)).cast("int")


def as_arrivals(cost_lines: DataFrame, price_files: DataFrame) -> DataFrame:
    """Both sources in one shape: (source, id, collection, file_name, line_no, arrived_at, body)."""
    c = cost_lines.select(F.lit("cost").alias("source"), F.col("doc_line_id").alias("id"), "collection",
                          "file_name", "line_no", "arrived_at", "body")
    p = price_files.select(F.lit("price").alias("source"), F.col("file_id").alias("id"),
                           F.lit(None).cast("string").alias("collection"), "file_name",
                           F.lit(None).cast("int").alias("line_no"), "arrived_at", "body")
    return c.unionByName(p)


def _attempt(batch_id: int) -> str:
    return f"batch={batch_id}/attempt={time.time_ns()}"


def receive(batch: DataFrame, ws: Workspace, batch_id: int) -> None:
    """Parse one micro-batch into the received tables, as a new attempt at the batch."""
    attempt = _attempt(batch_id)
    cost_lines = batch.where(F.col("source") == "cost").select(
        F.col("id").alias("doc_line_id"), "collection", "file_name", "line_no", "arrived_at", "body")
    price_files = batch.where(F.col("source") == "price").select(F.col("id").alias("file_id"), "body")
    # Rebalancing gives each bucket few files and still splits a large one.
    (costs.staged_cost_lines(cost_lines).withColumn("bucket", bucket_of("pais"))
     .hint("rebalance", F.col("outcome"), F.col("bucket")).write
     .partitionBy("outcome", "bucket").parquet(ws.path(RECEIVED_COSTS, attempt)))
    fields = [c.alias(name) for name, c in extract.price_fields(F.col("doc")).items()]
    (scan_envelopes(price_files).select("file_id", "position", id_key(F.col("doc")).alias("id"), *fields)
     .withColumn("bucket", bucket_of("pais")).hint("rebalance", F.col("bucket")).write
     .partitionBy("bucket").parquet(ws.path(RECEIVED_PRICES, attempt)))


def last_attempts(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The rows that the last attempt at each micro-batch wrote under ``path``, with their ``batch``."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = T.StructType([*schema, T.StructField("batch", T.LongType()), T.StructField("attempt", T.LongType())])
    received = spark.read.schema(fields).parquet(path)
    last = received.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return received.join(last, ["batch", "attempt"], "left_semi").select(*schema.names, "batch")


def _received(spark: SparkSession, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    # Either table may still be empty, with no file to take a schema from.
    no_lines = spark.createDataFrame([], "doc_line_id bigint, collection string, file_name string, arrived_at timestamp, body string")
    lines = T.StructType([*costs.staged_cost_lines(no_lines).schema, T.StructField("bucket", T.IntegerType())])
    return (last_attempts(spark, ws.path(RECEIVED_COSTS), lines).where("outcome = 'accepted'"),
            last_attempts(spark, ws.path(RECEIVED_PRICES), PRICE_FIELDS))


def received_inputs(spark: SparkSession, ws: Workspace, buckets: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted cost documents and usable price documents received so far, of some buckets or all.

    Of price documents with one ``_id``, only the first by file and position counts.
    """
    accepted, documents = _received(spark, ws)
    inside = F.lit(True) if buckets is None else F.col("bucket").isin(buckets)
    wanted = documents.where(inside)
    with_id = wanted.where("id is not null")
    first = (documents.select("id", "file_id", "position").join(with_id.select("id"), "id", "left_semi")
             .groupBy("id").agg(F.min(F.struct("file_id", "position")).alias("first")))
    loaded = wanted.where("id is null").union(
        with_id.join(first, "id").where(F.struct("file_id", "position") == F.col("first")).select(*wanted.columns))
    return (accepted.where(inside).select(*STAGED_COST_COLUMNS),
            loaded.where("reason is null").select("file_id", "position", "pais", PRICE_KEY))


def touched(spark: SparkSession, ws: Workspace, after: int) -> list[int]:
    """Buckets of the countries that batches after a given one have touched."""
    accepted, documents = _received(spark, ws)
    new = documents.where(F.col("batch") > after)
    same_id = documents.join(new.select("id"), "id", "left_semi")
    found = (accepted.where((F.col("batch") > after) & (F.col("pais") != "")).select("bucket")
             .union(new.select("bucket")).union(same_id.select("bucket")))
    return sorted(r.bucket for r in found.distinct().collect())


def current_buckets(spark: SparkSession, ws: Workspace, before: int | None = None) -> tuple[int, list[T.Row]]:
    """The last batch that was joined, ``before`` a given one, and where it left each bucket."""
    try:
        states = last_attempts(spark, ws.path(STATE), STATE_FIELDS)
    except AnalysisException:
        return -1, []
    rows = (states if before is None else states.where(F.col("batch") < before)).collect()  # few for each batch
    last = max((r.batch for r in rows), default=-1)
    return last, [r for r in rows if r.batch == last]


def join_again(spark: SparkSession, ws: Workspace, aging: DataFrame, buckets: list[int], attempt: str) -> list[tuple]:
    """Join the countries of some buckets; gives each bucket's files and counts.

    Countries that would be repeated are counted only.
    """
    accepted, prices = received_inputs(spark, ws, buckets)
    rates = aging.where(bucket_of("nombre_pais").isin(buckets))
    counted = integ.census(accepted, prices, rates)
    census = ws.path("refresh", attempt, "census")
    counted.write.parquet(census)
    counted = spark.read.schema(counted.schema).parquet(census)
    once = counted.where("integrated = 1")
    names = once.select("pais")
    joined = integ.integrate(accepted.join(names, "pais", "left_semi"), prices.join(names, "pais", "left_semi"), rates, once)
    rows = ws.path("refresh", attempt, "rows")
    joined.withColumn("bucket", bucket_of("pais")).hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(rows)
    counts = {r.bucket: r for r in counted.groupBy(bucket_of("pais").alias("bucket")).agg(
        F.count_if(F.col("integrated") == 1).alias("countries"), F.count_if(F.col("integrated") > 1).alias("repeated")).collect()}
    return [(b, f"{rows}/bucket={b}", census, counts[b].countries if b in counts else 0, counts[b].repeated if b in counts else 0)
            for b in buckets]


def publish(spark: SparkSession, ws: Workspace, buckets: list[tuple], run_ts: datetime) -> Published:
    """Make the warehouse a view of the buckets' files; refuse one with repeated countries or none."""
    total, repeated = sum(b[3] for b in buckets), sum(b[4] for b in buckets)
    if repeated:
        census = spark.read.parquet(*{b[2] for b in buckets if b[4]})
        current = [b[0] for b in buckets if b[4]]
        sample = (census.where((F.col("integrated") > 1) & bucket_of("pais").isin(current))
                  .groupBy("pais").agg(F.max("integrated").alias("rows")).orderBy(F.desc("rows"), "pais").limit(20).collect())
        raise LoadRejected(WAREHOUSE_TABLE, f"{repeated} repeated pais", [tuple(r) for r in sample])
    if not total:
        raise LoadRejected(WAREHOUSE_TABLE, "no country is present in all three sources")
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in INTEGRATED_SCHEMA)
    parts = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{b[1]}`" for b in buckets if b[3])
    stamp = run_timestamp(run_ts).strftime("%Y-%m-%d %H:%M:%S")
    table = ws.table(WAREHOUSE_TABLE)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT *, '{stamp}' AS ultima_actualizacion FROM ({parts})")
    return Published(table=table, path=ws.path("refresh"), rows=total)


def republish(spark: SparkSession, ws: Workspace, aging_cells: DataFrame, batch_id: int, run_ts: datetime) -> Published:
    """Join what changed since the last joined batch and publish the warehouse of everything received."""
    last, state = current_buckets(spark, ws, before=batch_id)
    sheet = aging_cells.agg(F.bit_xor(F.xxhash64(*aging_cells.columns))).first()[0] or 0
    kept = [tuple(r)[:5] for r in state]
    if not state or state[0].sheet != sheet:
        staging.load_sheet(staging.aging_sheet(aging_cells), ws)
        buckets, kept = list(range(BUCKETS)), []
    else:
        buckets = touched(spark, ws, last)
    attempt = _attempt(batch_id)
    joined = join_again(spark, ws, extract.extract_aging(spark.table(ws.table(AGING_TABLE))), buckets, attempt) if buckets else []
    state = sorted([*joined, *(b for b in kept if b[0] not in buckets)])
    spark.createDataFrame([(*b, sheet) for b in state], STATE_FIELDS).coalesce(1).write.parquet(ws.path(STATE, attempt))
    log.info("batch %d joined %d of %d buckets again", batch_id, len(buckets), BUCKETS)
    return publish(spark, ws, state, run_ts)


def start(spark: SparkSession, cost_landing: str, price_landing: str, cost_schema: T.StructType,
          price_schema: T.StructType, aging_cells: DataFrame, ws: Workspace,
          trigger: dict | None = None, max_files_per_trigger: int | None = None,
          run_ts: datetime | None = None):
    """Start the refresh stream; returns the running query.

    ``run_ts`` stamps the warehouse at every trigger; without it each takes its own time.
    """
    def read(path: str, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    arrivals = as_arrivals(read(cost_landing, cost_schema), read(price_landing, price_schema))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            receive(batch, ws, batch_id)
        finally:
            batch.unpersist()
        try:
            published = republish(spark, ws, aging_cells, batch_id, run_ts or datetime.now(timezone.utc))
            log.info("batch %d republished %d rows", batch_id, published.rows)
        except LoadRejected as err:
            log.warning("batch %d: %s; the last good warehouse stays published", batch_id, err)

    return (arrivals.writeStream
            .option("checkpointLocation", ws.path("checkpoints", "refresh_on_arrival"))
            .foreachBatch(on_batch)
            .trigger(**(trigger or {"availableNow": True}))
            .start())
