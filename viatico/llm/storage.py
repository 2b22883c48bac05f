"""Where the jobs of this package keep tables between steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from viatico.session import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table in the folder that driver and executors share."""
    return f"{shared_root(spark)}/viatico_llm/{name}-{uuid.uuid4().hex}"


def materialize(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = new_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
