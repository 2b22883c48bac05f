"""The raw landing tables, kept as Parquet under one folder.

``cost_docs``       one exported JSON text per line, with its collection and file
``bigmac_files``    whole burger-price JSON files (body NULL when the file is missing)
``aging_rows``      cells of the ageing sheet, as text
``population_rows`` cells of the population/cost sheet, as text
``cost_revisions``  revised cost documents, as in ``cost_docs``
``price_resends``   corrected price files, as in ``bigmac_files``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

LANDING_TABLES = ["cost_docs", "bigmac_files", "aging_rows", "population_rows"]


def read_landing(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landing table; Parquet keeps column pruning and filter pushdown."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def cost_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landing(spark, source_dir, "cost_docs")


def cost_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landing(spark, source_dir, "cost_revisions")


def price_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landing(spark, source_dir, "bigmac_files")


def aging_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landing(spark, source_dir, "aging_rows")


def price_resends(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landing(spark, source_dir, "price_resends")


def population_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landing(spark, source_dir, "population_rows")


def fingerprint(spark: SparkSession, source_dir: str, names: list[str]) -> str:
    """A text that changes when a file of the named tables does; reads no column of them."""
    parts = []
    for name in names:
        files = read_landing(spark, source_dir, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        n, mixed = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
        parts.append(f"{name}:{n}:{mixed or 0:x}")
    return " ".join(parts)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks before its JSON text is parsed.

    Parsing is CPU-bound, and a scan of few large row groups would leave cores idle.  By
    default the session setting ``viatico.parse.partitions`` counts, else the number of
    cores.  A scan that has as many partitions is left alone; a smaller one is shuffled
    once, which moves at most one split of text for each core.  Set it to 1 to never shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or int(spark.conf.get("viatico.parse.partitions", None)
                                   or spark.sparkContext.defaultParallelism)
    if target <= 1 or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
