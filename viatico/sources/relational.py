"""Relational tables over JDBC, read in parallel slices and written in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def relational_scan(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                    predicate: str | None = None, partition_column: str | None = None,
                    bounds: tuple[int, int] | None = None, num_partitions: int = 1,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read chosen columns of a table, optionally filtered.

    With ``partition_column`` and ``bounds`` the read is split into
    ``num_partitions`` range queries that run in parallel.  The projection and the
    predicate are pushed into the database's query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", num_partitions))
    df = reader.load()
    if columns:
        df = df.select(*[F.col(c) for c in columns])
    if predicate:
        df = df.where(predicate)
    return df


def relational_replace(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table with the rows of ``df`` (drop, create, insert)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
