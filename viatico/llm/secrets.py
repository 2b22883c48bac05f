"""Credentials in texts: by their form, and by how badly a tokenizer compresses them.

A vocabulary learned from writing has long tokens for words and short ones for random
strings.  So a long string with few characters a token is likely a key, unless it is a
digest or an identifier, which are as random and harmless.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatico.llm import arrays

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Digests by their length in hexadecimal digits (MD5, SHA-1, SHA-2), and UUIDs.
_DIGEST = re.compile(r"[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
                     r"|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
# Names of things: words and numbers joined by separators or capitals, and plain numbers.
# Each part has one way to match, so the time grows with the length of the string alone.
_IDENTIFIER = re.compile(r"[-_/+=]*+((?>[A-Z]?[a-z]{2,}|[A-Z]+(?![a-z])|[A-Za-z])[0-9]{0,4}+([-_/+=]++|(?=[A-Z])|$)"
                         r"|[0-9]++([-_/+=]++|$))++")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, str]


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file, by default in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_name(string: str, vocabulary: str, characters_per_token: float) -> bool:
    """Whether a string is built like an identifier, of words that the tokenizer knows.

    Keys of capitals or of small letters can be built like one, but hold no such words.
    """
    if not _IDENTIFIER.fullmatch(string):
        return False
    words = _WORD.findall(string)
    if not words or words == [string]:
        return not words
    tokens = _vocabulary(vocabulary).encode_ordinary(" " + " ".join(words).lower())
    return sum(map(len, words)) > characters_per_token * len(tokens)


def find(text: str, vocabulary: str, characters_per_token: float = 2.0) -> list[Span]:
    """Spans (start, end, kind) of the secrets of a text, in code points, by start and kind."""
    found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    known = sorted(found)
    covered, at = 0, 0
    for m in _LONG.finditer(text):
        while at < len(known) and known[at][0] <= m.start():
            covered, at = max(covered, known[at][1]), at + 1
        if covered < m.end() and not _DIGEST.fullmatch(m[0]):
            dense = len(m[0]) <= characters_per_token * len(_vocabulary(vocabulary).encode_ordinary(m[0]))
            if dense and not _is_name(m[0], vocabulary, characters_per_token):
                found.append((m.start(), m.end(), 3))
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda x: (x[0], x[2]))]


def scan(docs: DataFrame, vocabulary: str, characters_per_token: float = 2.0) -> DataFrame:
    """Secrets of every text: doc_id and spans, a list of start, end and kind.

    Kinds: assign (a value given to a password, secret, token or API key), access (a cloud
    access key id), hex (a long hexadecimal string) and random (a string of 20 characters
    or more with at most ``characters_per_token``, outside the others).  ``docs`` has
    doc_id and text; other columns are ignored.  Null and empty texts have no spans;
    repeated rows give a row each.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches):
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in find(t, vocabulary, characters_per_token)]
                     for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<start:long,end:long,kind:string>>")


def _without(text: str | None, vocabulary: str, mark: str) -> str | None:
    spans = find(text, vocabulary) if text else []
    if not spans:
        return text
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += text[at:start], mark
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, vocabulary: str, mark: str = "[secret]") -> DataFrame:
    """The documents, with all their columns, with ``mark`` in place of each secret in text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in arrays.chunks(batches):
            at = rows.schema.get_field_index("text")
            clean = [_without(t, vocabulary, mark) for t in rows.column(at).to_pylist()]
            columns = [*rows.columns[:at], pa.array(clean, rows.schema.field(at).type), *rows.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays(columns, schema=rows.schema)

    return docs.mapInArrow(run, docs.schema)
