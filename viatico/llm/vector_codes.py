"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components become integers, so distances are exact and every machine gets the same codes.
The nearest entry is found by an equal-average search: entries are sorted by the sum of
their components, and the search goes outward from the part's own sum.  For parts of d
components, the squared gap between two sums is at most d times the squared distance, so it
ends when the next gap rules out anything as near as the best entry found.

Codebooks are learned in rounds over all vectors.  Each task returns sums of fixed size,
which Spark adds up; only those and the codebooks pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS = 1 << 13


def _limit(size: int) -> int:
    """Largest integer component for which squared sums over a part of this size fit in 64 bits."""
    return (1 << 30) // size


def whole_numbers(values: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """floor(scale * value) of vectors (n, dimensions), cut into (n, parts, dimensions / parts)."""
    size = values.shape[1] // parts
    scaled = np.floor(values.astype(np.float64) * scale)
    return np.clip(scaled, -_limit(size), _limit(size)).astype(np.int64).reshape(len(values), parts, size)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each part, the lowest among equals, and its squared distance."""
    n, size = parts.shape
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], parts.sum(axis=1)
    right = np.searchsorted(sums, own)
    left = right - 1
    best, found = np.full(n, np.iinfo(np.int64).max // size), np.full(n, len(entries))
    active = np.arange(n)
    while len(active):
        low, high = left[active], right[active]
        below = own[active] - sums[np.maximum(low, 0)]
        above = sums[np.minimum(high, len(sums) - 1)] - own[active]
        go_left = (low >= 0) & ((high == len(sums)) | (below <= above))
        gap = np.where(go_left, below, above)
        on = (go_left | (high < len(sums))) & (gap * gap <= best[active] * size)
        active, go_left = active[on], go_left[on]
        entry = order[np.where(go_left, left[active], right[active])]
        distance = ((parts[active] - entries[entry]) ** 2).sum(axis=1)
        nearer = (distance < best[active]) | ((distance == best[active]) & (entry < found[active]))
        best[active[nearer]], found[active[nearer]] = distance[nearer], entry[nearer]
        left[active] -= go_left
        right[active] += ~go_left
    return found, best


def _vectors(batches: Iterator[pa.RecordBatch], column: str, books: np.ndarray,
             scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with a usable vector, and their integer parts, some thousand rows at a time."""
    parts, _, size = books.shape
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            rows = batch.slice(at, _ROWS)
            vectors = rows.column(rows.schema.get_field_index(column))
            rows = rows.filter(pc.fill_null(pc.equal(pc.list_value_length(vectors), parts * size), False))
            flat = rows.column(rows.schema.get_field_index(column)).flatten().to_numpy(zero_copy_only=False)
            values = flat.astype(np.float64).reshape(-1, parts * size)
            usable = np.isfinite(values).all(axis=1)
            if usable.any():
                yield rows.filter(pa.array(usable)), whole_numbers(values[usable], parts, scale)


def learn(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> np.ndarray | None:
    """Codebooks (parts, entries, components) fitted to all rows of ``vectors``: vec_id and embedding.

    They start as the vectors with the smallest vec_ids; each round moves an entry to the mean
    of the parts nearest to it, rounded down, and leaves unused ones.  Vectors that are null, or
    hold a null, NaN or infinite component, count for nothing; nor do those that differ in length from
    the vector with the smallest vec_id.  None without any usable vector.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    usable = vectors.filter((F.size("embedding") > 0) & F.forall("embedding", finite)).select("vec_id", "embedding")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(1).collect()
    if not first:
        return None
    length = len(first[0]["embedding"])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = (usable.filter(F.size("embedding") == length).orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
             .limit(entries).collect())
    books = whole_numbers(np.array([r["embedding"] for r in start]), parts, scale).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = _sums(vectors, books, scale)
        used = sums[:, :, -1:] > 0
        books = np.where(used, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), books)
    return books


def _sums(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """Component sums, and as last value the number, of the parts nearest to each entry."""
    parts, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, size + 1), np.int64)
        for _, values in _vectors(batches, "embedding", books, scale):
            for part in range(parts):
                found, _ = nearest(values[:, part], books[part])
                np.add.at(total[part, :, :size], found, values[:, part])
                total[part, :, size] += np.bincount(found, minlength=entries)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    table = (vectors.select("embedding").mapInArrow(run, "cell long, total long")
             .groupBy("cell").agg(F.sum("total").alias("total")).toArrow())
    out = np.zeros(parts * entries * (size + 1), np.int64)
    out[np.asarray(table["cell"])] = np.asarray(table["total"])
    return out.reshape(parts, entries, size + 1)


def encode(vectors: DataFrame, books: np.ndarray | None, scale: int = 4096) -> DataFrame:
    """Code and error of every usable vector: vec_id, label, code, error.

    ``code`` has the entry of each part as two hex digits; ``error`` sums the squared
    distances.  Unusable vectors, as ``learn`` says, give no row; repeated rows give one each.
    """
    types = dict(vectors.dtypes)
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema)
    if books.shape[1] > 256:
        raise ValueError("a code holds two hex digits a part, so at most 256 entries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _vectors(batches, "embedding", books, scale):
            found = [nearest(values[:, part], books[part]) for part in range(len(books))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([code.tobytes().hex() for code in codes]),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, schema)
