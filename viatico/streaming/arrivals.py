"""Cost lines per collection and arrival day, kept current as lines arrive.

A stateful streaming aggregation: the state is one count per (collection, day), so
it stays small however long the stream runs, and no watermark is set because a line
must be counted on the day it lands however late it is.  Progress and state live in
the checkpoint, so a restart resumes without counting any line twice.  Each
micro-batch publishes the complete current counts as a new table snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from viatico.session import Workspace
from viatico.sinks.snapshots import new_run_id, replace_table

TABLE = "arrivals_per_day"


def arrivals_per_day(lines: DataFrame) -> DataFrame:
    """``(collection, day, lines)`` with day the UTC date of ``arrived_at`` (batch or stream)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int"))
    return lines.groupBy("collection", day.alias("day")).agg(F.count(F.lit(1)).alias("lines"))


def start(spark: SparkSession, landing_dir: str, schema: T.StructType, ws: Workspace,
          trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the counting stream over Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = arrivals_per_day(reader.parquet(landing_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, ws, TABLE, run_id=f"batch{batch_id:09d}_{new_run_id()}")

    return (counts.writeStream.outputMode("complete")
            .option("checkpointLocation", ws.path("checkpoints", TABLE))
            .foreachBatch(publish)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def current(spark: SparkSession, ws: Workspace) -> DataFrame:
    return spark.table(ws.table(TABLE))
