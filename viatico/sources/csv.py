"""Spreadsheet exports as header CSV files.

The reader takes every cell as text, so missing-value tokens (``NA``, ``N/A``,
``null``, ...) can be mapped to NULL before types are decided.  Inference then looks
at the non-missing cells of each column in one aggregation pass: a column is
``bigint`` when every value is a whole number, ``double`` when every value is a
decimal number, and stays ``string`` otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from viatico.functions.columns import (
    DECIMAL_PATTERN, INTEGER_PATTERN, MISSING_TOKENS, conform_schema, missing_to_null, normalize_headers,
)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Header CSV, UTF-8, doubled quotes allowed, every cell as text.

    With ``multi_line`` quoted cells may hold newlines, and each file is read by one task;
    without it large files are split among tasks.
    """
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
            .option("encoding", "UTF-8").option("inferSchema", False).csv(path))


def infer_types(df: DataFrame, tokens: list[str] = MISSING_TOKENS) -> T.StructType:
    """The narrowest of bigint / double / string that fits every non-missing cell of each column."""
    stats = []
    for c in df.columns:
        v = missing_to_null(F.col(f"`{c}`"), tokens)
        stats += [F.count(v).alias(f"n|{c}"), F.count_if(v.rlike(INTEGER_PATTERN)).alias(f"i|{c}"),
                  F.count_if(v.rlike(DECIMAL_PATTERN)).alias(f"d|{c}")]
    row = df.agg(*stats).first()
    fields = []
    for c in df.columns:
        n, i, d = row[f"n|{c}"], row[f"i|{c}"], row[f"d|{c}"]
        t = T.LongType() if n and i == n else T.DoubleType() if n and d == n else T.StringType()
        fields.append(T.StructField(c, t, True))
    return T.StructType(fields)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             tokens: list[str] = MISSING_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read a sheet: headers normalised, missing tokens as NULL, typed by ``schema`` or inferred."""
    text = normalize_headers(read_csv_text(spark, path, multi_line))
    text = text.select(*[missing_to_null(F.col(f"`{c}`"), tokens).alias(c) for c in text.columns])
    return conform_schema(text, schema or infer_types(text, tokens))


def read_sheets(spark: SparkSession, paths: dict[str, str], multi_line: bool = True) -> DataFrame:
    """Several sheets as one table, each read by :func:`read_csv`, with their name in ``sheet``.

    A column that a sheet lacks is NULL there; one that is whole in a sheet and decimal in
    another is decimal.
    """
    sheets = [read_csv(spark, path, multi_line=multi_line).select(F.lit(name).alias("sheet"), "*")
              for name, path in paths.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sheets)
