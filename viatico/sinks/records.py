"""JSON record export and import with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_records(df: DataFrame, location: str) -> str:
    """One JSON object per row, every field written, NULLs as ``null``."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(location)
    return location


def read_records(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read JSON records back under ``schema``; fields are matched by name."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(location)
