"""Column shaping: headers, missing tokens, projections, casts, totals, rounding, stamps."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Cell texts that a spreadsheet export uses for "no value", matched exactly and
# case-sensitively on the whole cell.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA",
    "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
]

# A plain or exponent-form decimal number, with optional surrounding spaces.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A whole number, with optional surrounding spaces.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def normalize_header(name: str) -> str:
    """Strip, lower-case and turn each space into ``_``; accents stay."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`; two names colliding is an error."""
    names = [normalize_header(c) for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"normalised headers collide: {dupes}")
    return df.toDF(*names)


def missing_to_null(c: Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """NULL when the cell is NULL or one of the missing tokens, else the cell."""
    return F.when(~c.isin(tokens), c)


def to_double(text: Column) -> Column:
    """A decimal or exponent-form number in text as double; anything else gives NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def to_long(text: Column) -> Column:
    """A whole number in text as bigint; fractions or other text give NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("bigint"))


def convert(text: Column, data_type: T.DataType) -> Column:
    """Convert sheet text to a declared type without failing the job."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return to_long(text).cast(data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return to_double(text).cast(data_type)
    return text.try_cast(data_type)


def drop_join_collisions(left: DataFrame, right: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Drop non-key names that both sides carry, from both sides, before joining them."""
    shared = (set(left.columns) & set(right.columns)) - set(keys)
    return left.drop(*shared), right.drop(*shared)


def filter_present(df: DataFrame, columns: list[str], reject_empty: bool = False) -> DataFrame:
    """Keep rows where every listed column is not NULL (and not ``""`` if asked)."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    if reject_empty:
        cond = cond & reduce(lambda a, b: a & b, [F.col(c) != F.lit("") for c in columns])
    return df.where(cond)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit rows to ``schema`` by name: cast present columns, fill absent ones with NULL."""
    exprs = []
    for f in schema.fields:
        if f.name in df.columns:
            src = df.schema[f.name].dataType
            c = F.col(f"`{f.name}`")
            c = c if src == f.dataType else (convert(c, f.dataType) if isinstance(src, T.StringType)
                                             else c.try_cast(f.dataType))
        else:
            c = F.lit(None).cast(f.dataType)
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def round2(c: Column | str) -> Column:
    """Round to 2 decimals, halves away from zero, on the shortest decimal text of the double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2)


def row_total(*columns: str) -> Column:
    """Sum left to right; any NULL term makes the total NULL."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in columns])


def scale_units(c: Column | str, factor: float = 1e6) -> Column:
    """Divide by ``factor`` as a double (population in millions by default)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double") / F.lit(float(factor))


def run_timestamp(run_ts: datetime | None = None) -> datetime:
    """The run's instant in UTC, to the second; now when not given."""
    ts = run_ts or datetime.now(timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).replace(microsecond=0)


def load_stamp(run_ts: datetime) -> Column:
    """One formatted load time, ``yyyy-MM-dd HH:mm:ss`` in UTC, as a literal."""
    return F.lit(run_timestamp(run_ts).strftime("%Y-%m-%d %H:%M:%S"))
