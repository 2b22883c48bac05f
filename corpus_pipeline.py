"""A training corpus from raw documents: language, near duplicates, benchmarks, secrets, packing.

Each stage takes (spark, docs, source_dir) and works on all documents that the stage
before it kept.  Texts, copies of rows, nulls and empty tables are treated as the
operators in ``viatico.llm`` say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatico.llm import decontamination, language, near_duplicates, packing, secrets, storage
from viatico.llm.tokens import tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents whose language can be told and fill it in where it is missing; those without any word go."""
    return language.drop_undetermined(docs, language.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that quote no passage of the benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep every document, with its secrets struck out and its length counted anew."""
    clean = secrets.redact(docs, secrets.vocabulary_path())
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row for each piece, with its ids."""
    return packing.pack(docs, tokenizer_path(), end_id=1)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, source_dir), name)
    return docs
