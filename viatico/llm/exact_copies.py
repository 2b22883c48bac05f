"""Exact copies of texts, found by a digest index that outlives the jobs that fill it.

The index is a table of digests in buckets, each sorted by digest.  A delivery of
documents is reduced to one row for each of its texts, anti-joined with the index by
sort-merge, and what is left is appended.  The index is never shuffled for that, only the
delivery's digests are.

Texts are equal if they are after lower-casing A to Z; a null text counts as empty.
"""

from __future__ import annotations

import string

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viatico.llm import storage
from viatico.llm.bitmap import mark
from viatico.llm.key_joins import attach

_TEXTS_PER_BUCKET = 4_000_000  # some 160 MB


def buckets_for(texts: int) -> int:
    """How many buckets an index for so many texts needs, for a task to hold one."""
    return max(8, -(-texts // _TEXTS_PER_BUCKET))


def normalized(text: Column) -> Column:
    """The text with A to Z as small letters, every other character as it is."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def digests(docs: DataFrame) -> DataFrame:
    """Doc_id and digest of every row of ``docs``, and a number that tells equal rows apart."""
    return storage.materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(normalized(F.col("text")), 256)).alias("digest")), "digests")


class DigestIndex:
    """Digests of all texts seen so far, each with the doc_id of the document that stays.

    ``path`` is a folder that all machines of the cluster reach.  A new index gets
    ``buckets`` buckets, see ``buckets_for``; an existing one keeps its own.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 256):
        self.spark = spark
        try:
            buckets = spark.read.parquet(f"{path}/layout").first()["buckets"]
        except AnalysisException:
            spark.range(1).select(F.lit(buckets).alias("buckets")).coalesce(1).write.parquet(f"{path}/layout")
        self.buckets = buckets
        self.name = "digests_" + spark.range(1).select(F.md5(F.lit(path).cast("binary"))).first()[0]
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, doc_id BIGINT) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/digests'""")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, delivery: DataFrame) -> None:
        """Append the texts of a delivery, given by its ``digests``, that the index lacks.

        The largest doc_id of a new text is kept with it.  Adding a delivery again changes nothing.
        """
        texts = delivery.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
        new = texts.join(self.table().hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def groups(self, rows: DataFrame) -> DataFrame:
        """The given rows with keep_id, group_size and kept.

        All of their texts must be in the index.  ``keep_id`` is the document that stays for
        a row's text and ``group_size`` counts the rows with that text.  One row of each text is
        kept, or none if an earlier delivery brought it under another doc_id.
        """
        texts = rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("last"))
        known = storage.materialize(
            texts.join(self.table().withColumnRenamed("doc_id", "keep_id").hint("merge"), "digest"), "text_groups")
        kept = (F.col("row") == F.col("last.row")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return attach(rows, known, "digest", "group_size").withColumn("kept", kept).drop("last")


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents, with all their columns, that bring a text the index did not hold; adds their texts.

    Of rows with equal texts the one with the largest doc_id stays, those without one counting as the
    smallest.  Only rows that share a doc_id with a dropped one are shuffled.  No rows give no rows.
    """
    rows = digests(docs)
    index.add(rows)
    found = storage.materialize(index.groups(rows), "copies")
    flag = "_".join(["copy", *docs.columns])  # no column of the documents
    marked = mark(docs, found.filter("not kept"), flag)
    digest = F.unhex(F.sha2(normalized(F.col("text")), 256))
    checked = marked.filter(F.col(flag)).withColumn(flag, digest).dropDuplicates(["doc_id", flag]).alias("d")
    stay = found.filter("kept").alias("f")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col(f"d.{flag}") == F.col("f.digest"))
    return marked.filter(~F.col(flag)).drop(flag).union(checked.join(stay, same, "left_semi").drop(flag))
