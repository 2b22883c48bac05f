"""Find the passages of benchmark items in documents with a Wu-Manber search over words.

The patterns are all runs of ten words of the items.  A table gives for each pair of
words how far the search may move on when it ends a window; where it may not, the
patterns that end in that pair are compared with the words themselves.  Most words of a
clean text are never looked at as the end of a window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatico.llm import arrays, storage

_SEGMENT = 512  # words that one search position walks through
_TABLE = 1 << 18


class Patterns:
    """Search tables for patterns of equal length, given as tuples of words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.words, self.items = list(patterns), list(patterns.values())
        self.length = len(self.words[0])
        flat = pa.array([b" ".join(p).decode("utf-8", "surrogateescape") for p in self.words], pa.large_string())
        hashes = arrays.cut(flat, arrays.FOLDED).hashes.reshape(len(self.words), self.length)
        self.block = min(2, self.length)
        self.shifts = np.full(_TABLE, self.length - self.block + 1, np.int64)
        for end in range(self.block - 1, self.length):
            slots = self._blocks(hashes.ravel(), np.arange(len(hashes)) * self.length + end) & np.uint64(_TABLE - 1)
            np.minimum.at(self.shifts, slots.astype(np.int64), self.length - 1 - end)
        last = self._blocks(hashes.ravel(), np.arange(1, len(hashes) + 1) * self.length - 1)
        self.order = np.argsort(last, kind="stable")
        self.last = last[self.order]

    def _blocks(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hash of the block of words that ends at each place."""
        return arrays.mix(hashes[at - 1] + hashes[at] * np.uint64(3)) if self.block == 2 else hashes[at]

    def find(self, words: arrays.Words) -> Iterator[tuple[int, int]]:
        """(index of the first word, pattern) of every occurrence."""
        hashes, data = words.hashes, words.codes.tobytes()
        first, stop = words.first[:-1] + self.length - 1, words.first[1:]
        segments = np.maximum(0, -(-(stop - first) // _SEGMENT))
        at = np.repeat(first, segments) + arrays.ragged(np.zeros(len(first), np.int64), segments) * _SEGMENT
        ends = np.minimum(at + _SEGMENT, np.repeat(stop, segments))
        while len(at):
            blocks = self._blocks(hashes, at)
            shifts = self.shifts[(blocks & np.uint64(_TABLE - 1)).astype(np.int64)]
            stay = np.flatnonzero(shifts == 0)
            low = np.searchsorted(self.last, blocks[stay], side="left")
            for i in np.flatnonzero(low < len(self.last)):
                place, block, k = int(at[stay[i]]), blocks[stay[i]], int(low[i])
                if self.last[k] != block:
                    continue
                start = place - self.length + 1
                here = tuple(data[a:b] for a, b in zip(words.starts[start:place + 1], words.ends[start:place + 1]))
                while k < len(self.last) and self.last[k] == block:
                    if self.words[self.order[k]] == here:
                        yield start, int(self.order[k])
                    k += 1
            at = at + np.maximum(shifts, 1)
            going = at < ends
            at, ends = at[going], ends[going]


class Matcher:
    """Finds the windows of some benchmark items, given as (item id, text)."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int):
        by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            found = arrays.cut(pa.array([text or ""], pa.large_string()), arrays.FOLDED)
            data = found.codes.tobytes()
            words = [data[a:b] for a, b in zip(found.starts, found.ends)]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                by_length[size][tuple(words[i:i + size])].add(str(item))
        self.groups = [Patterns(x) for x in by_length.values()]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
        """Per text: its word count, the runs of words hit as (start, end), the items found."""
        words = arrays.cut(texts, arrays.FOLDED)
        edges = np.zeros(len(words.starts) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for group in self.groups:
            for start, pattern in group.find(words):
                edges[start] += 1
                edges[start + group.length] -= 1
                items[int(np.searchsorted(words.first, start, side="right")) - 1] |= group.items[pattern]
        spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        covered = np.cumsum(edges) > 0
        for i in (i for i, found in enumerate(items) if found):
            hit = np.concatenate([[False], covered[slice(*words.first[i:i + 2])], [False]])
            turns = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
            spans[i] = list(zip(turns[::2], turns[1::2]))
        return words.counts, spans, items


def _search_in_parts(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, search: Callable) -> DataFrame:
    """Run ``search``, made from a part's matcher, over the documents for one part of the benchmark after another.

    With several parts, the documents are written after each, so tasks hold the patterns of one part only.
    """
    for items, more in _blocks(benchmark, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(Matcher(items, window))
        docs = docs.mapInArrow(search(shared), docs.schema)
        if more:
            docs = storage.materialize(docs, "benchmark_part")
            shared.unpersist()
    return docs


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[tuple[object, str | None]], bool]]:
    """The benchmark items in parts of about ``block_bytes`` of text, and whether more follow."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes) or 1
    for i in range(n):
        part = benchmark.select("item_id", "text")
        if n > 1:
            part = part.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i)
        yield [(row[0], row[1]) for row in part.collect()], i < n - 1


SPANS = "array<struct<start:long,end:long>>"


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """Which words of each document lie in a window of a benchmark item, and of which items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  A
    window is ``window`` consecutive words of an item, or all words of a shorter one.
    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored.  The result has doc_id, n_words, spans (runs of hit words, from 0, end
    exclusive) and items (distinct item ids as text, sorted).  Null texts have no words;
    items without words match nothing; repeated rows give a row each.  The benchmark is
    read in parts of ``block_bytes``, one after another; each searches all documents.
    """
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    found = _search_in_parts(found, benchmark, window, block_bytes, _searcher)
    return found.select("doc_id", "n_words", "spans", F.array_sort("items").alias("items"))


def _searcher(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches):
            counts, spans, items = shared.value.search(texts)
            before = rows.column(3).to_pylist(), rows.column(4).to_pylist()
            spans = [_union([*((x["start"], x["end"]) for x in a), *b]) if a else b for a, b in zip(before[0], spans)]
            yield pa.RecordBatch.from_arrays([
                rows.column(0), rows.column(1), pa.array(counts, pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], rows.schema.field(3).type),
                pa.array([sorted({*a, *b}) for a, b in zip(before[1], items)], rows.schema.field(4).type)],
                schema=rows.schema)
    return run


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                      block_bytes: int = 16 << 20) -> DataFrame:
    """The documents, with all their columns, that hold no window of a benchmark item.

    Documents without text stay, and so does each of several equal rows.  An empty benchmark drops none.
    """
    return _search_in_parts(docs, benchmark, window, block_bytes, _dropper)


def _dropper(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches):
            yield rows.filter(pa.array([not found for found in shared.value.search(texts)[2]], pa.bool_()))
    return run
