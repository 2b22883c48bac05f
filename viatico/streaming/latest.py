"""The newest accepted cost document per country, upserted as cost lines arrive.

Each micro-batch is parsed and reduced to its newest document per country; that is
merged with the current keyed table by the same rule (latest ``arrived_at``, then
the larger ``doc_line_id``) and the result is published as a new snapshot.  The
rule is associative and idempotent, so a late line only replaces a row when it is
newer, and a micro-batch replayed after a failure changes nothing.  The reduction
is a grouped ``max`` over a struct, which Spark aggregates partially before the
shuffle, so a country holding a large share of the lines does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from viatico.plans import costs
from viatico.session import Workspace
from viatico.sinks.snapshots import new_run_id, replace_table

TABLE = "latest_cost_per_country"
ORDER = ["arrived_at", "doc_line_id"]


def newest_per_country(docs: DataFrame) -> DataFrame:
    """One row per non-blank ``pais``: the row with the latest arrival, ties by larger id."""
    others = [c for c in docs.columns if c not in ("pais", *ORDER)]
    best = (docs.where(F.col("pais") != F.lit(""))
            .groupBy("pais").agg(F.max(F.struct(*ORDER, *others)).alias("b")))
    return best.select("pais", *[F.col(f"b.{c}").alias(c) for c in docs.columns if c != "pais"])


def accepted_documents(lines: DataFrame) -> DataFrame:
    """Accepted cost lines flattened, with their arrival time."""
    return costs.cost_documents(lines, keep=["doc_line_id", "arrived_at"])


def merge(current: DataFrame | None, batch_docs: DataFrame) -> DataFrame:
    """Upsert ``batch_docs`` into ``current`` by the newest-document rule."""
    incoming = newest_per_country(batch_docs)
    if current is None:
        return incoming
    return newest_per_country(current.unionByName(incoming))


def start(spark: SparkSession, landing_dir: str, schema: T.StructType, ws: Workspace,
          trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the upsert stream over Parquet cost-line files landing in ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = ws.table(TABLE)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = spark.table(table) if spark.catalog.tableExists(table.replace("`", "")) else None
        replace_table(merge(current, accepted_documents(batch)), ws, TABLE,
                      run_id=f"batch{batch_id:09d}_{new_run_id()}")

    return (reader.parquet(landing_dir).writeStream
            .option("checkpointLocation", ws.path("checkpoints", TABLE))
            .foreachBatch(upsert)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def current(spark: SparkSession, ws: Workspace) -> DataFrame:
    return spark.table(ws.table(TABLE))
