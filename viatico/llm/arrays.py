"""Texts as numpy arrays: the words of a whole Arrow batch are cut and hashed at once.

Tasks get their rows as Arrow batches, whose strings lie end to end in one byte buffer.
Working on that buffer costs a few nanoseconds a byte where a Python loop over words
costs some hundred a word.  Memory follows the chunk size, not the partition's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BLOCK = 1 << 19

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_classes(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """For each byte 0 if it separates words, else the byte itself (A-Z as a-z if asked)."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255  # a byte that no UTF-8 text has
    if fold_case:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


# Words between white space, and words of letters, digits and any non-ASCII character.
SPACED = byte_classes(b"\x20\t\n\x0b\x0c\r")
FOLDED = byte_classes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]),
                      fold_case=True)


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows holding about ``limit`` bytes of text, or one longer row.

    Yields the rows and their texts; a null text becomes an empty one.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()), "")
        ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at), texts.slice(at, to - at)
            at = to


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null texts and the n + 1 offsets that part them."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
    return values, bounds - bounds[0]


@dataclass
class Words:
    """Words of some texts: byte starts and ends, hashes, and where each text's words begin."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    _hashes: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """The text that each word is of."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = run_hashes(_BYTE_VALUES, self.codes, self.starts, self.ends)
        return self._hashes


def cut(texts: pa.Array, classes: np.ndarray) -> Words:
    """Find the runs of bytes whose class is not 0, never across two texts."""
    data, bounds = raw(texts)
    codes = classes[data]
    inside = codes != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    opens[edges] = inside[edges]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(codes, starts, ends, np.searchsorted(starts, bounds))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _BLOCK), _powers(_BASE_INVERSE, _BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(values: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run codes[start:end]; equal runs hash alike in every process.

    A run's hash is a polynomial in ``values[code]``: the difference of two prefix sums,
    moved to exponent 0 by the inverse of the base.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _BLOCK - 1, side="right")))
        n = int(ends[to - 1] - low)
        up, down = _POWERS if n < _BLOCK else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[codes[low:low + n]] * up[:n], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[b] - sums[a]) * down[a])
        at = to
    return out


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the index of its first word."""
    n = len(words.starts) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    texts = words.texts
    at = np.flatnonzero(texts[:n] == texts[size - 1:])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + words.hashes[at + k])
    return out, at


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)
