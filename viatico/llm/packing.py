"""Pack documents into fixed-length training sequences by harmonic classes.

Each task packs its own rows, without a shuffle.  A document gives full sequences while
it can; its rest, of length r, joins class ``capacity // r``, whose sequences always take
that many rests.  What then stays free is filled with pieces cut from a small pool of
documents, so full sequences have no padding.  A task's last tokens fill sequences whose
lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatico.llm import arrays
from viatico.llm.tokens import encoder

SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Packs the documents of one task; holds a few sequences' worth of tokens at a time."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.pool: deque[tuple] = deque()
        self.pooled = 0
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, ids, total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def _from_pool(self, n: int) -> list[tuple]:
        """Pieces of n tokens in all from the front of the pool."""
        taken = []
        while n:
            doc, start, ids, total = self.pool.popleft()
            taken.append((doc, start, ids[:n], total))
            if len(ids) > n:
                self.pool.appendleft((doc, start + n, ids[n:], total))
            used = min(n, len(ids))
            n, self.pooled = n - used, self.pooled - used
        return taken

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        total, full = len(ids), len(ids) // self.capacity * self.capacity
        for start in range(0, full, self.capacity):
            self._emit([(doc, start, ids[start:start + self.capacity], total)])
        rest = (doc, full, ids[full:], total)
        length = total - full
        if not length:
            return
        if self.pooled < self.capacity:
            self.pool.append(rest)
            self.pooled += length
            return
        size = self.capacity // length
        group = self.waiting[size]
        group.append(rest)
        if len(group) == size:
            self._emit(group + self._from_pool(self.capacity - sum(len(x[2]) for x in group)))
            del self.waiting[size]

    def finish(self) -> None:
        for group in self.waiting.values():
            self.pool.extend(group)
            self.pooled += sum(len(x[2]) for x in group)
        self.waiting.clear()
        while self.pooled:
            self._emit(self._from_pool(min(self.capacity, 1 << (self.pooled.bit_length() - 1))))


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    doc, start, ids, total, sequence, offset = zip(*pieces)
    ends = np.cumsum([0, *(4 * len(x) for x in ids)], dtype=np.int32)
    data = np.concatenate(ids).astype("<u4", copy=False)
    return pa.RecordBatch.from_arrays([
        pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
        pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data)]),
        pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
        ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """The pieces that fill the sequences, one row each, with their token ids.

    ``docs`` has doc_id and text; other columns are ignored.  Every token of every
    document, and the ``end_id`` after it, lies in exactly one piece.  A null or empty
    text has its end id only; repeated rows are packed each; no rows give no pieces.
    ``ids`` holds little-endian 32-bit integers, ``start`` is the piece's place in its
    document and ``offset`` its place in its sequence.  ``capacity`` is a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)
        for rows, texts in arrays.chunks(batches):
            ids, counts = encoder(tokenizer).encode(texts, end_id)
            ends = np.cumsum(counts)
            for doc, a, b in zip(rows.column(0).to_pylist(), (ends - counts).tolist(), ends.tolist()):
                packer.add(doc, ids[a:b])
            if packer.done:
                yield _batch(packer.done)
                packer.done = []
        packer.finish()
        if packer.done:
            yield _batch(packer.done)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
