"""Jobs over the documents table of a source folder, each (spark, source_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatico.llm import (decontamination, exact_copies, language, licenses, line_rules, near_duplicates, packing,
                         resampling, secrets, sharding, storage, token_shards, vector_codes)
from viatico.llm.key_joins import attach
from viatico.llm.tokens import tokenizer_path


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode the corpus into wavelet-matrix shards and list each document as read from them."""
    path = storage.new_folder(spark, "token_shards")
    token_shards.write_shards(documents(spark, source_dir), path, tokenizer_path(), end_id=2)
    return token_shards.read_documents(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 2048 tokens and list the pieces that fill them."""
    pieces = packing.pack(documents(spark, source_dir), tokenizer_path(), end_id=1)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal the corpus to 40 shards whose row counts differ by one at most."""
    return sharding.assign(documents(spark, source_dir), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of the benchmark items."""
    found = decontamination.find_passages(documents(spark, source_dir),
                                          spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of each document and the verdict of the line rules."""
    return line_rules.judge(documents(spark, source_dir))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = documents(spark, source_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = language.identify(docs, language.learn(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def target_like(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample the corpus towards its documents labelled good and not toxic.

    As many documents are kept, in proportion, as the labels call good.
    """
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    good = F.col("quality") == 1
    share = labels.agg(F.avg(good.cast("double"))).first()[0]
    target = labels.filter(good & (F.coalesce("toxic", F.lit(0)) == 0))
    return resampling.resample(documents(spark, source_dir), target, 1.0 if share is None else share)


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near duplicates of each document: five-word shingles, similarity 0.8 or more."""
    return near_duplicates.classify(documents(spark, source_dir))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document, counted by kind and listed with their places."""
    found = secrets.scan(documents(spark, source_dir), secrets.vocabulary_path())
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_form = F.filter("spans", lambda x: x["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that each document names, and where."""
    found = licenses.detect(documents(spark, source_dir))
    base = F.transform("phrases", lambda x: x["label"])
    labels = F.array_union(base, F.transform("detections", lambda x: x["label"]))
    sure = F.greatest(F.coalesce(F.array_max(F.transform("detections", lambda x: x["sure"])), F.lit(0.0)),
                      F.when(F.size("phrases") > 0, 0.5).otherwise(0.0))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("phrases", F.lit(0).cast("long"), lambda total, x: total + x["places"]).alias("n_base"),
        F.array_min(F.transform("phrases", lambda x: x["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("phrases", lambda x: x["last"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"), sure.alias("score"))


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays for each text, from a digest index that the corpus fills in two deliveries.

    The index keeps the first document that brings a text, so the larger half of the doc_ids comes first.
    """
    rows = exact_copies.digests(documents(spark, source_dir))
    index = exact_copies.DigestIndex(spark, storage.new_folder(spark, "digest_index"),
                                     exact_copies.buckets_for(rows.count()))
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    later = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    index.add(rows.filter(later))
    index.add(rows.filter(~later))
    return index.groups(rows).select("doc_id", "keep_id", "group_size", "kept",
                                     F.lower(F.hex("digest")).alias("text_sha256"))


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of eight hexadecimal pairs for the corpus's vectors, and what they lose, also by label."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    books = vector_codes.learn(vectors)
    codes = storage.materialize(vector_codes.encode(vectors, books), "vector_codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows"))
    numbers = [] if books is None else books.ravel().tolist()
    digest = F.sha2(F.lit(",".join(map(str, numbers))), 256)
    return attach(codes, labels, "label", "rows").select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
