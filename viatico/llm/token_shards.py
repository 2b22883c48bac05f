"""Token ids of a corpus in wavelet matrices: small files that still answer questions.

A wavelet matrix keeps a sequence of ids as one bit plane per binary digit, each plane
ordered by the digits above it.  With counts of the set bits along each plane it gives
the id at any place, how often an id occurs before a place, and where its k-th
occurrence is, without unpacking the rest.  Each shard is one row of a Parquet table, so
any store that Spark can write holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viatico.llm import arrays
from viatico.llm.tokens import encoder

SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                "zeros array<long>, planes binary")
_BLOCK = 64  # bytes of a plane between two stored counts


class WaveletMatrix:
    """A sequence of ids as bit planes, highest digit first."""

    def __init__(self, n: int, zeros: np.ndarray, planes: np.ndarray):
        self.n, self.zeros, self.planes = n, zeros, planes.reshape(len(zeros), -1)
        self._counts: np.ndarray | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        levels = max(1, int(ids.max(initial=0)).bit_length())
        width = -(-len(ids) // (8 * _BLOCK)) * _BLOCK
        planes, zeros = np.zeros((levels, width), np.uint8), np.zeros(levels, np.int64)
        order = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        for level in range(levels):
            bits = (order >> (levels - 1 - level)) & 1 == 1
            packed = np.packbits(bits)
            planes[level, :len(packed)] = packed
            low = order[~bits]
            zeros[level] = len(low)
            order = np.concatenate([low, order[bits]])
        return cls(len(ids), zeros, planes)

    def decode(self) -> np.ndarray:
        """All ids in order."""
        levels = len(self.zeros)
        values = np.zeros(self.n, np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            bits = np.unpackbits(self.planes[level], count=self.n).view(bool)
            out = np.empty_like(values)
            out[~bits] = values[:self.zeros[level]]
            out[bits] = values[self.zeros[level]:] | values.dtype.type(1 << (levels - 1 - level))
            values = out
        return values

    @property
    def counts(self) -> np.ndarray:
        """Set bits of each plane before each block."""
        if self._counts is None:
            each = np.bitwise_count(self.planes).reshape(len(self.zeros), -1, _BLOCK).sum(axis=2, dtype=np.int64)
            self._counts = np.pad(np.cumsum(each, axis=1), ((0, 0), (1, 0)))
        return self._counts

    def _ones(self, level: int, at: int) -> int:
        """Set bits of a plane before a place."""
        block = at // (8 * _BLOCK)
        part = self.planes[level, block * _BLOCK:at // 8 + 1]
        ones = int(self.counts[level, block]) + int(np.bitwise_count(part[:at // 8 - block * _BLOCK]).sum())
        return ones + ((int(part[-1]) >> (8 - at % 8)).bit_count() if at % 8 else 0)

    def access(self, at: int) -> int:
        """The id at a place."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for level in range(len(self.zeros)):
            ones = self._ones(level, at)
            bit = self._ones(level, at + 1) - ones
            value = value * 2 + bit
            at = int(self.zeros[level]) + ones if bit else at - ones
        return value

    def _range(self, value: int, to: int) -> tuple[int, int]:
        """Where the occurrences of an id before a place lie below the last plane."""
        start = 0
        levels = len(self.zeros)
        if value >> levels:
            return 0, 0
        for level in range(levels):
            a, b = self._ones(level, start), self._ones(level, to)
            if value >> (levels - 1 - level) & 1:
                start, to = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, to = start - a, to - b
        return start, to

    def rank(self, value: int, to: int | None = None) -> int:
        """How often an id occurs before a place, or at all."""
        start, end = self._range(value, self.n if to is None else to)
        return end - start

    def select(self, value: int, k: int) -> int:
        """The place of the k-th occurrence of an id, from 0; -1 if there are fewer."""
        start, end = self._range(value, self.n)
        if not 0 <= k < end - start:
            return -1
        at = start + k
        for level in reversed(range(len(self.zeros))):
            bit = value >> (len(self.zeros) - 1 - level) & 1
            at = self._find(level, bit, at - int(self.zeros[level]) if bit else at)
        return at

    def _find(self, level: int, bit: int, k: int) -> int:
        """The place of the k-th set or clear bit of a plane."""
        before = self.counts[level]
        if not bit:
            before = np.arange(len(before)) * 8 * _BLOCK - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * _BLOCK:(block + 1) * _BLOCK])
        return block * 8 * _BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])


def matrix(row) -> WaveletMatrix:
    """The wavelet matrix of a row of the shard table."""
    return WaveletMatrix(row["n_tokens"], np.array(row["zeros"], np.int64), np.frombuffer(row["planes"], np.uint8))


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_tokens: int = 1 << 20) -> None:
    """Encode every text and write the ids, in ascending doc_id order, as a table of shards.

    ``docs`` has doc_id and text; other columns are ignored.  ``end_id`` follows each
    document; a null text counts as empty.  Documents are never cut: a shard closes
    once it holds ``shard_tokens`` ids or more.  Rows that repeat a doc_id are each
    kept, side by side, ordered by text.  No rows give an empty table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                            ("zeros", pa.list_(pa.int64())), ("planes", pa.binary())])
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, counts, held = [], [], []

        def close() -> pa.RecordBatch:
            made = WaveletMatrix.build(np.concatenate(held))
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "n_tokens": made.n, "doc_ids": doc_ids, "doc_tokens": counts,
                "zeros": made.zeros.tolist(), "planes": made.planes.tobytes()}], schema)

        for rows, texts in arrays.chunks(batches, limit=min(shard_tokens, arrays.CHUNK_BYTES)):
            ids, n = encoder(tokenizer).encode(texts, end_id)
            held.append(ids)
            doc_ids += rows.column(0).to_pylist()
            counts += n.tolist()
            if sum(map(len, held)) >= shard_tokens:
                yield close()
                doc_ids, counts, held, shard = [], [], [], shard + 1
        if held:
            yield close()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a shard table: doc_id, start, ids.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # Sums over parts, then within each: no task sees more than one part's shards.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start")))
    starts = (shards.select("part", "shard", "n_tokens").join(parts, "part")
              .select("part", "shard", (F.col("part_start") + F.coalesce(
                  F.sum("n_tokens").over(before.partitionBy("part").orderBy("shard")), F.lit(0))).alias("start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                ids = matrix(row).decode().astype("<u4")
                bounds = np.concatenate([[0], 4 * ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - counts),
                    pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])],
                    ["doc_id", "start", "ids"])

    return (shards.join(starts, ["part", "shard"])
            .select("n_tokens", "doc_ids", "doc_tokens", "zeros", "planes", "start")
            .mapInArrow(run, "doc_id long, start long, ids binary"))
