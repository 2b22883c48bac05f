"""Replace a catalog table without ever leaving it empty or half written.

Each load writes a new snapshot folder; only after the checks pass is the catalog
table repointed to it (``CREATE TABLE ... LOCATION`` the first time, then ``ALTER
TABLE ... SET LOCATION``).  A failed load leaves the previous snapshot published.
One writer per table at a time is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from viatico.session import Workspace


class LoadRejected(RuntimeError):
    """A load that failed its checks; nothing was published."""

    def __init__(self, table: str, reason: str, sample: list | None = None):
        self.table, self.reason, self.sample = table, reason, sample or []
        detail = f": {self.sample}" if self.sample else ""
        super().__init__(f"load of {table} rejected, {reason}{detail}")


@dataclass
class Published:
    table: str
    path: str
    rows: int
    counts: dict = field(default_factory=dict)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def current_location(spark: SparkSession, table: str) -> str | None:
    """Folder the table points at, or None when it does not exist."""
    if not spark.catalog.tableExists(table.replace("`", "")):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def switch_table(spark: SparkSession, table: str, location: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> None:
    """Point ``table`` at ``location``, creating it with ``schema`` on first use.

    A partitioned snapshot has its partitions registered after the switch.
    """
    if spark.catalog.tableExists(table.replace("`", "")):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        partitions = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {partitions} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")


def write_snapshot(df: DataFrame, ws: Workspace, name: str, run_id: str,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` into a fresh snapshot folder of table ``name`` and return the folder."""
    location = ws.path("tables", name, f"snapshot={run_id}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return location


def replace_table(df: DataFrame, ws: Workspace, name: str, run_id: str | None = None,
                  partition_by: list[str] | None = None) -> Published:
    """Write a snapshot, switch the table to it and count its rows."""
    run_id = run_id or new_run_id()
    location = write_snapshot(df, ws, name, run_id, partition_by)
    table = ws.table(name)
    switch_table(ws.spark, table, location, df.schema, partition_by)
    rows = ws.spark.read.schema(df.schema).parquet(location).count()
    return Published(table=table, path=location, rows=rows)
