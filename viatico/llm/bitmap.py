"""A bitmap of ids, small enough to send to every task, that spares most rows a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 1 << 18  # of 64 bits each; some 10 MB as a broadcast table, for any number of ids


def mark(rows: DataFrame, ids: DataFrame, flag: str) -> DataFrame:
    """Add a flag that is true for every row whose doc_id is among ``ids``, and for few others.

    The more ids share the bitmap, the more other rows are flagged, so an exact join has to
    follow; it then moves the flagged rows alone.
    """
    word = lambda key: F.pmod(key, F.lit(_WORDS)).alias("_word")
    bit = lambda key: F.pmod(F.shiftrightunsigned(key, 40), F.lit(64)).cast("int")
    hashed: Column = F.xxhash64("doc_id")
    bits = (ids.select(word(hashed), F.call_function("shiftleft", F.lit(1).cast("long"), bit(hashed)).alias("_bit"))
            .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    found = rows.join(F.broadcast(bits), word(hashed) == F.col("_word"), "left")
    return found.withColumn(flag, F.coalesce(F.getbit("_bits", bit(hashed)) == 1, F.lit(False))).drop("_word", "_bits")
