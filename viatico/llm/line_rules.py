"""Quality rules on lines: drop what a host repeats on many pages, and documents left thin.

Boilerplate such as menus, notices and footers shows as one line in many documents of a
host.  A first pass over the texts hashes their lines, which are counted by host; a second
one measures each document and takes out the lines found to be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatico.llm import arrays, storage

_LINES = arrays.byte_classes(b"\n")
# Lines are compared by their words alone: case, digits, punctuation and spacing don't count.
_LETTERS = arrays.FOLDED.copy()
_LETTERS[48:58] = 0
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_words")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _of_text(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return keys ^ arrays.mix(of.astype(np.uint64) + np.uint64(1))


def _lines(texts: pa.Array) -> tuple[arrays.Words, np.ndarray, np.ndarray]:
    """The lines, a hash of each one's words of letters, and whether it has any.

    Lines of digits and punctuation alone are nobody's boilerplate.
    """
    lines, plain = arrays.cut(texts, _LINES), arrays.cut(texts, _LETTERS)
    low, high = np.searchsorted(plain.starts, lines.starts), np.searchsorted(plain.starts, lines.ends)
    place = (np.arange(len(plain.starts)) - np.repeat(low, high - low)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(arrays.mix(plain.hashes + place * np.uint64(0x9E3779B97F4A7C15)))])
    return lines, sums[high] - sums[low], high > low


def _frequent(lines: arrays.Words, keys: np.ndarray, has: np.ndarray, repeated: pa.Array) -> np.ndarray:
    """Which lines are among the repeated ones given with each text."""
    sizes = np.asarray(pc.fill_null(pc.list_value_length(repeated), 0))
    listed = np.asarray(repeated.flatten()).astype(np.int64).view(np.uint64)
    return has & np.isin(_of_text(keys, lines.texts), _of_text(listed, np.repeat(np.arange(len(sizes)), sizes)))


def _without(texts: pa.Array, lines: arrays.Words, drop: np.ndarray) -> pa.Array:
    """The texts without some lines and the line breaks after them."""
    data, bounds = arrays.raw(texts)
    ends = np.minimum(lines.ends[drop] + 1, bounds[1:][lines.texts[drop]])
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, lines.starts[drop], 1)
    np.add.at(edges, ends, -1)
    stays = np.cumsum(edges)[:-1] == 0
    offsets = np.concatenate([[0], np.cumsum(arrays.per_text(stays, bounds))]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[stays]))


def measure(texts: pa.Array, repeated: pa.Array, window: int = 8) -> tuple[dict[str, np.ndarray], pa.Array]:
    """Counts per text, and the texts without the repeated lines given with each."""
    data, bounds = arrays.raw(texts)
    words = arrays.cut(texts, arrays.SPACED)
    n = len(texts)
    first_bytes = (data & 0xC0) != 0x80
    out = {"n_words": words.counts, "word_chars": arrays.per_text(first_bytes & (words.codes != 0), bounds),
           "n_symbols": arrays.per_text(_SYMBOLS[data], bounds)}

    hashes, at = arrays.windows(words, window)
    at = at[_repeats(_of_text(hashes, words.texts[at]))]
    covered = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + window, -1)
    out["n_repeat_words"] = arrays.per_text(np.cumsum(covered)[:-1] > 0, words.first)

    lines, keys, has = _lines(texts)
    line_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    of = lines.texts[line_words > 0]
    exact = _of_text(lines.hashes[line_words > 0], of)
    out["n_dup_lines"] = np.bincount(of, minlength=n) - np.bincount(of[np.unique(exact, return_index=True)[1]],
                                                                   minlength=n)
    drop = _frequent(lines, keys, has, repeated)
    out["removed_words"] = np.bincount(lines.texts[drop], weights=line_words[drop], minlength=n).astype(np.int64)
    return out, _without(texts, lines, drop)


def _with_repeated(docs: DataFrame, host: str, max_documents: int, max_share: float, name: str) -> DataFrame:
    """The documents with the hashes of their host's frequent lines in a last column."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches):
            lines, keys, has = _lines(texts)
            keys, of = keys[has], lines.texts[has]
            first = np.unique(_of_text(keys, of), return_index=True)[1]
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(of[first])), pa.array(keys[first].view(np.int64))],
                                             ["host", "line"])

    key = F.coalesce(F.col(host).cast("string"), F.lit(""))
    sizes = docs.groupBy(key.alias("host")).agg(F.count("*").alias("documents"))
    frequent = (docs.select(key.alias("host"), "text").mapInArrow(hashed, "host string, line long")
                .groupBy("host", "line").count().filter(F.col("count") > max_documents)
                .join(sizes, "host").filter(F.col("count") > max_share * F.col("documents")))
    # A host has few of them: its documents' mean number of lines over the share at most.
    lists = storage.materialize(frequent.groupBy(F.col("host").alias(f"{name}_host")).agg(F.collect_list("line").alias(name)),
                                "repeated_lines")
    return docs.join(lists, key == F.col(f"{name}_host"), "left").select(*(docs[c] for c in docs.columns), name)


def remove_repeated_lines(docs: DataFrame, host: str = "source", max_documents: int = 10,
                          max_share: float = 0.1) -> DataFrame:
    """The documents, with all their columns, without the frequent lines of their host in text.

    Lines are frequent as in ``judge``.  All rows stay, also those left without text.
    """
    name = "_".join(["repeated", *docs.columns])  # no column of the documents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches):
            lines, keys, has = _lines(texts)
            at, last = rows.schema.get_field_index("text"), rows.num_columns - 1
            clean = _without(texts, lines, _frequent(lines, keys, has, rows.column(last)))
            clean = pc.if_else(rows.column(at).is_valid(), clean, None).cast(rows.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*rows.columns[:at], clean, *rows.columns[at + 1:last]],
                                             schema=rows.schema.remove(last))

    return _with_repeated(docs, host, max_documents, max_share, name).mapInArrow(run, docs.schema)


def judge(docs: DataFrame, host: str = "source", max_documents: int = 10, max_share: float = 0.1,
          min_left: float = 0.5, min_words: int = 20, max_repeated: float = 0.3) -> DataFrame:
    """Measure every document, take out its host's frequent lines and say whether to keep it.

    ``docs`` has doc_id, text and the column named by ``host``; other columns are ignored.
    A line is frequent if more than ``max_share`` of a host's documents have it, and more
    than ``max_documents``, which spares the lines of tiny hosts.  ``clean_text`` is the text
    without them.  A document fails by itself (base_failed) with fewer than ``min_words``
    words or more than ``max_repeated`` of them in repeated runs of eight; it also goes when
    the other lines hold fewer than ``min_words`` words or less than ``min_left`` of its own.
    Null texts have no words and fail; a null host is a host of its own; repeated rows
    count and are returned each; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches):
            counts, clean = measure(texts, rows.column(3))
            clean = pc.if_else(rows.column(1).is_valid(), clean, None).cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(counts[x], pa.int64()) for x in _COUNTS), clean],
                                             ["doc_id", *_COUNTS, "clean_text"])

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.col(host).cast("string").alias("host"))
    measured = _with_repeated(docs, "host", max_documents, max_share, "repeated").mapInArrow(
        run, f"doc_id long, {', '.join(f'{x} long' for x in _COUNTS)}, clean_text string")
    left = F.col("n_words") - F.col("removed_words")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= min_words) & (left >= min_left * F.col("n_words"))))
