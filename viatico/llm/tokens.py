"""Token ids of whole texts by a byte-level BPE of the tokenizers library.

Such a tokenizer splits a text into pieces (words with their leading blank, numbers,
punctuation, white space) and merges bytes within a piece only.  So each piece that a
task has not seen lately goes through the library, and repeated ones take their ids
from a table of fixed size.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from viatico.llm.arrays import ragged, run_hashes

# Code points below this have had the same class in every Unicode version; texts with
# others are encoded by the library as a whole.
_PLAIN = 0x250
_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 4
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_values = np.random.default_rng(7).integers(1, 1 << 63, _PLAIN, dtype=np.uint64) | np.uint64(1)


def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(_PLAIN)], np.uint8)
    table[[9, 10, 11, 12, 13, 32, 0x85, 0xA0]] = _SPACE
    return table


_CLASSES = _classes()
# Byte-level vocabularies write each byte as a visible character: itself where Latin-1
# has one, else the next from U+0100.
_visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _visible)}


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file, by default in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of plain texts begin, for texts end to end with these bounds."""
    n = len(codes)
    if not n:
        return np.empty(0, np.int64)
    kind = _CLASSES[codes]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    new = edge[:n].copy()
    new[1:] |= kind[1:] != kind[:-1]
    # The last of some white space stands apart where more text follows: a blank leads
    # the next piece, anything else is a piece of its own.
    follows = np.flatnonzero(new[1:] & ~edge[1:n] & (kind[:-1] == _SPACE)) + 1
    new[follows - 1] = True
    led = codes[follows - 1] == 32
    new[follows[led]] = False
    # 's, 't, 're and so on are pieces where the apostrophe begins one.
    quotes = np.flatnonzero((codes[:-1] == 39) & new[:-1] & new[1:] & ~edge[1:n] & (kind[1:] == _LETTER))
    for at in quotes:
        tail = "".join(map(chr, codes[at + 1:at + 3]))
        stop = bounds[np.searchsorted(bounds, at, side="right")]
        for end in _CONTRACTIONS:
            if tail.startswith(end) and at + 1 + len(end) <= stop:
                new[at + 1] = False
                if at + 1 + len(end) < n:
                    new[at + 1 + len(end)] = True
                break
    return np.flatnonzero(new)


class Encoder:
    """Encodes texts with a tokenizer file; keeps the ids of recent pieces in tables of fixed size."""

    def __init__(self, path: str, slots: int = 1 << 20, kept_ids: int = 1 << 22):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.keys = np.zeros(slots, np.uint64)
        self.at = np.zeros(slots, np.int32)
        self.n = np.zeros(slots, np.int32)
        self.kept_ids = kept_ids
        self.ids = np.zeros(kept_ids, np.uint32)
        self.used = 0

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces, and their count per piece, from the tokenizer's merge model alone."""
        merge = self.tokenizer.model.tokenize
        found = [[token.id for token in merge(p.encode().decode("latin-1").translate(_BYTE_CHARACTERS))]
                 for p in pieces]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, each text followed by ``end_id``; and their count per text."""
        strings = texts.to_pylist()
        codes = [np.frombuffer(s.encode("utf-32-le"), np.uint32) for s in strings]
        plain = np.array([not len(c) or c.max() < _PLAIN for c in codes], bool)
        ids, counts = self._encode_plain([s for s, p in zip(strings, plain) if p],
                                         [c for c, p in zip(codes, plain) if p], end_id)
        if plain.all():
            return ids, counts
        others = self._library([s for s, p in zip(strings, plain) if not p])
        total = np.empty(len(strings), np.int64)
        total[plain], total[~plain] = counts, [len(x) + 1 for x in others]
        starts = np.empty(len(strings), np.int64)
        starts[plain] = np.cumsum(counts) - counts
        starts[~plain] = len(ids) + np.cumsum(total[~plain]) - total[~plain]
        end = np.array([end_id], np.uint32)
        return np.concatenate([ids, *(x for other in others for x in (other, end))])[ragged(starts, total)], total

    def _encode_plain(self, strings: list[str], codes: list[np.ndarray],
                      end_id: int) -> tuple[np.ndarray, np.ndarray]:
        if not strings:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        bounds = np.cumsum([0, *map(len, codes)])
        joined, codes = "".join(strings), np.concatenate(codes)
        starts = piece_starts(codes, bounds)
        ends = np.append(starts[1:], len(codes))[:len(starts)]
        keys = run_hashes(_values, codes, starts, ends)
        slots = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        if self.used > self.kept_ids:
            self.keys[:], self.used = 0, 0
        at, n = self.at[slots].astype(np.int64), self.n[slots].astype(np.int64)
        new = np.flatnonzero(self.keys[slots] != keys)
        new_keys, first, inverse = np.unique(keys[new], return_index=True, return_inverse=True)
        first = new[first]
        ids, counts = self._encode_pieces([joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        offsets = self.used + np.cumsum(counts) - counts
        at[new], n[new] = offsets[inverse], counts[inverse]
        stop = self.used + len(ids)
        if stop >= len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(len(ids) + self.kept_ids // 4, np.uint32)])
        self.ids[self.used:stop], self.ids[stop] = ids, end_id
        slots = (new_keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        self.keys[slots], self.at[slots], self.n[slots] = new_keys, offsets, counts
        self.used = stop
        last = np.searchsorted(starts, bounds[1:])
        at, n = np.insert(at, last, stop), np.insert(n, last, 1)
        total = np.cumsum(n)[last + np.arange(len(strings))]
        return self.ids[ragged(at, n)], np.diff(total, prepend=0)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per process and file; a worker keeps it, and the pieces it knows, from task to task."""
    return Encoder(path)
