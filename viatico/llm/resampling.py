"""Pick the documents that read most like a target corpus, by importance resampling.

Two generative models count hashed words and word pairs, one over the target texts and
one over all.  A document's weight is the log ratio of its probabilities under the two.
Adding Gumbel noise and keeping the highest draws documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatico.llm import arrays, storage


def _features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text that each is of."""
    words = arrays.cut(texts, arrays.SPACED)
    pairs, at = arrays.windows(words, 2)
    of = words.texts
    return (np.concatenate([words.hashes, pairs]) % np.uint64(buckets)).astype(np.int64), np.concatenate([of, of[at]])


def log_ratios(docs: DataFrame, target_ids: DataFrame, buckets: int, sample: int) -> np.ndarray:
    """Log ratio of each bucket's probability in the target texts and in all texts.

    All documents count for the raw model.  The target model takes about ``sample`` of the
    ids, chosen by hash, so they fit in memory for any input.
    """
    ids = target_ids.select(F.col("doc_id").cast("long")).filter("doc_id is not null").distinct()
    n = ids.count()
    if n > sample:
        ids = ids.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * sample / n))
    chosen = docs.sparkSession.sparkContext.broadcast(np.array(sorted(r[0] for r in ids.collect()), np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), np.int64)
        for rows, texts in arrays.chunks(batches):
            features, of = _features(texts, buckets)
            target = np.isin(np.asarray(rows.column(0).fill_null(-1)), chosen.value)
            total[0] += np.bincount(features, minlength=buckets)
            total[1] += np.bincount(features[target[of]], minlength=buckets)
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(x[seen]) for x in total)],
                                         ["bucket", "everywhere", "in_target"])

    counts = np.full((2, buckets), 0.5)
    rows = (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "bucket long, everywhere long, in_target long")
            .groupBy("bucket").agg(F.sum("everywhere"), F.sum("in_target")).collect())
    for bucket, everywhere, in_target in rows:
        counts[:, bucket] += everywhere, in_target
    everywhere, in_target = np.log(counts / counts.sum(axis=1, keepdims=True))
    return (in_target - everywhere).astype(np.float32)


def resample(docs: DataFrame, target_ids: DataFrame, share: float, buckets: int = 1 << 16, sample: int = 50_000,
             seed: int = 0) -> DataFrame:
    """Draw a share of the documents, preferring those like the target ones.

    ``docs`` has doc_id and text, ``target_ids`` the doc_id of target documents; other
    columns are ignored.  The result has doc_id, weight (the log ratio), draw (the weight
    plus noise) and kept, for every document.  The number kept is right to one in 100,000.
    The noise follows from doc_id and ``seed``, so repeated rows are kept or dropped
    together.  Null and empty texts have weight 0.  No documents give no rows, and without
    target documents all texts are about as likely.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, target_ids, buckets, sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches):
            features, of = _features(texts, buckets)
            weights = np.bincount(of, weights=ratios.value[features], minlength=rows.num_rows)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(weights, pa.float64())], ["doc_id", "weight"])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    drawn = storage.materialize(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, weight double")
        .withColumn("draw", F.col("weight") - F.log(-F.log(uniform))), "resampling")
    least = drawn.agg(F.percentile_approx("draw", 1 - share, 100_000)).first()[0]
    return drawn.withColumn("kept", F.lit(share == 1) | (F.col("draw") > F.lit(least)))
