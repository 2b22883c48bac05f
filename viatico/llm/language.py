"""Language of texts, and of the spans within mixed ones.

The script of a word narrows the languages it may be of; a model of byte trigrams,
learned from labelled texts, scores the word under each.  The Viterbi algorithm then
finds the best labels for a text's words, where each change of language costs a penalty,
so a stray word does not make a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatico.llm import arrays

UNDETERMINED = "und"
_BUCKETS = 1 << 16
_EXCLUDED = -30.0  # score of a word in a script that the language doesn't use
# First code points of ranges of letters, and the script of each.
_SCRIPTS = [(0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"),
            (0x600, "arabic"), (0x900, "indic"), (0xE00, "thai"), (0xF00, "tibetan"), (0x10A0, "georgian"),
            (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1780, "khmer"), (0x1800, "other"),
            (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
            (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
            (0xFB00, "other"), (0x20000, "han")]
_NAMES = sorted({name for _, name in _SCRIPTS})
_RANGE_STARTS = np.array([start for start, _ in _SCRIPTS])
_RANGE_SCRIPTS = np.array([_NAMES.index(name) for _, name in _SCRIPTS])


def _words(texts: pa.Array) -> arrays.Words:
    """Words of letters, lower-cased, each with one separator after it."""
    plain = pc.utf8_lower(pc.replace_substring_regex(texts, pattern=r"[^\p{L}]+", replacement=" "))
    nothing, blank = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    return arrays.cut(pc.binary_join_element_wise(plain, nothing, blank), arrays.SPACED)


def _trigrams(codes: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that end at each place; those before a word count as 0."""
    last = codes.astype(np.uint32)
    before = np.zeros((2, len(codes)), np.uint32)
    before[0, 1:], before[1, 2:] = last[:-1], last[:-2]
    before[1][before[0] == 0] = 0
    mixed = (before[1] << 16 | before[0] << 8 | last) * np.uint32(2654435761)
    return mixed >> np.uint32(16)


def _scripts(words: arrays.Words) -> np.ndarray:
    """Script of the first letter of each word."""
    padded = np.concatenate([words.codes, np.zeros(3, np.uint8)]).astype(np.int64)
    a, b, c, d = (padded[words.starts + k] for k in range(4))
    low = a < 0x80, a < 0xE0, a < 0xF0
    point = np.select(low, [a, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63],
                      (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63)
    return _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, point, side="right") - 1]


@dataclass
class Model:
    """Languages, most frequent first; scores of trigram buckets; which scripts each one uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: arrays.Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.scores[_trigrams(words.codes)], words.starts, axis=0)
        used = self.scripts[_scripts(words)]
        return np.where(used, scores, np.where(used.any(axis=1, keepdims=True), _EXCLUDED, 0)).astype(np.float32)


def learn(docs: DataFrame, sample_per_language: int = 4000) -> Model:
    """Fit a model to the texts and non-null lang of ``docs``.

    About ``sample_per_language`` texts of each language are used, chosen by a hash of the
    text; rows without text or lang teach nothing.  Without any, the model knows no language.
    """
    labelled = docs.select("text", F.col("lang").cast("string")).filter("text is not null and lang is not null")
    counts = sorted(((n, lang) for lang, n in labelled.groupBy("lang").count().collect()), key=lambda x: (-x[0], x[1]))
    languages = [lang for _, lang in counts]
    if not languages:
        return Model([], np.zeros((_BUCKETS, 0), np.float32), np.zeros((len(_NAMES), 0), bool))
    shares = F.create_map(*(F.lit(x) for n, lang in counts for x in (lang, min(1.0, sample_per_language / n))))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(1_000_000) * shares[F.col("lang")])
    places = {lang: i for i, lang in enumerate(languages)}
    width = _BUCKETS + len(_NAMES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * width, np.int64)
        for rows, texts in arrays.chunks(batches):
            words = _words(texts)
            of = np.array([places[x] for x in rows.column(1).to_pylist()], np.int64)
            ends = np.append(words.starts[1:], len(words.codes))[:len(words.starts)]
            inside = arrays.ragged(words.starts, ends - words.starts)
            bytes_of = np.repeat(of[words.texts], ends - words.starts)
            total += np.bincount(bytes_of * width + _trigrams(words.codes)[inside], minlength=len(total))
            total += np.bincount(of[words.texts] * width + _BUCKETS + _scripts(words), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["feature", "n"])

    table = np.zeros(len(languages) * width)
    for feature, n in sample.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        table[feature] = n
    table = table.reshape(len(languages), width).T
    trigrams, scripts = table[:_BUCKETS], table[_BUCKETS:]
    scores = np.log((trigrams + 0.5) / (trigrams.sum(axis=0) + 0.5 * _BUCKETS))
    scores -= scores.mean(axis=1, keepdims=True)
    scores[_trigrams(np.zeros(1, np.uint8))] = 0
    return Model(languages, scores.astype(np.float32), scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0)))


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The labels with the highest sum of scores less the penalties, for each text's words.

    ``first`` holds where each text's words begin, and their number.  One label is best
    throughout where no other one gains more than half a penalty on any stretch, since
    each stretch ends in a switch that it shares with one more at most.  Only the other
    texts are searched, all of them together, word by word.
    """
    labels = np.zeros(len(scores), np.int64)
    mixed = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if a < b:
            part = scores[a:b]
            labels[a:b] = best = int(part.sum(axis=0, dtype=np.float64).argmax())
            gains = np.cumsum(part - part[:, best:best + 1], axis=0, dtype=np.float64)
            lowest = np.minimum(np.minimum.accumulate(gains, axis=0), 0)
            if (gains[1:] - lowest[:-1]).max(initial=0) > penalty / 2 or gains[0].max() > penalty / 2:
                mixed.append((b - a, a))
    if not mixed:
        return labels
    sizes, starts = (np.array(x) for x in zip(*sorted(mixed, reverse=True)))
    stays = np.arange(scores.shape[1])
    came_from = np.empty((int(sizes.sum()), scores.shape[1]), np.int16)
    best, steps = scores[starts].astype(np.float64), []
    at = 0
    for t in range(1, int(sizes[0])):
        n = int(np.searchsorted(-sizes, -t))  # texts longer than t
        last = best[:n]
        top = last.argmax(axis=1)
        switched = last[np.arange(n), top][:, None] - penalty
        came_from[at:at + n] = np.where(switched > last, top[:, None], stays)
        steps.append((at, n))
        best[:n] = np.maximum(last, switched) + scores[starts[:n] + t]
        at += n
    label = best.argmax(axis=1)
    labels[starts + sizes - 1] = label
    for t in range(int(sizes[0]) - 1, 0, -1):
        at, n = steps[t - 1]
        label[:n] = came_from[at + np.arange(n), label[:n]]
        labels[starts[:n] + t - 1] = label[:n]
    return labels


RESULT = "doc_id long, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"


def _identify(model: Model, texts: pa.Array, penalty: float) -> tuple[list[str], np.ndarray, list[list[dict]]]:
    n, k = len(texts), len(model.languages)
    words = _words(texts)
    if not k or not len(words.starts):
        return [UNDETERMINED] * n, np.zeros(n), [[] for _ in range(n)]
    scores = model.word_scores(words)
    labels = best_labels(scores, words.first, penalty)
    of, sizes = words.texts, words.ends - words.starts
    letters = np.bincount(of * k + labels, weights=sizes, minlength=n * k).reshape(n, k)
    best = letters.argmax(axis=1)
    # How clear the chosen language is on its own words, times its share of the text.
    own = labels == best[of]
    sums = np.stack([np.bincount(of[own], weights=scores[own, j], minlength=n) for j in range(k)], axis=1)
    odds = np.exp(np.clip(sums - sums[np.arange(n), best][:, None], -50, 50)).sum(axis=1)
    score = letters[np.arange(n), best] / np.maximum(letters.sum(axis=1), 1) / np.maximum(odds, 1)
    turns = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (of[1:] != of[:-1])))
    spans: list[list[dict]] = [[] for _ in range(n)]
    for a, b in zip(turns.tolist(), [*turns[1:].tolist(), len(labels)]):
        text = int(of[a])
        spans[text].append({"start": a - int(words.first[text]), "end": b - int(words.first[text]),
                            "lang": model.languages[labels[a]]})
    known = words.counts > 0
    return [model.languages[b] if there else UNDETERMINED for b, there in zip(best, known)], score * known, spans


def identify(docs: DataFrame, model: Model, penalty: float = 12.0) -> DataFrame:
    """Language of every text: doc_id, lang_pred, score from 0 to 1, and its spans.

    ``lang_pred`` is the language of most of a text's letters; ``und`` if it is null or has
    no letter.  ``spans`` are runs of words (of letters, from 0, end exclusive) in one
    language.  Words in a script that no learned language uses fit all alike; ties go to
    the language with more labelled texts.  Columns other than doc_id and text are
    ignored; repeated rows give a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    limit = arrays.CHUNK_BYTES * 4 // max(4, len(model.languages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches, limit=limit):
            found, score, spans = _identify(shared.value, texts, penalty)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(found, pa.string()), pa.array(score, pa.float64()), pa.array(spans, kind)],
                ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RESULT)


def drop_undetermined(docs: DataFrame, model: Model, penalty: float = 12.0) -> DataFrame:
    """The documents, with all their columns, whose text has a word of letters, each with its language.

    Where ``lang`` is null it becomes the language found; a given one stays.  A model that knows no
    language, as after learning from unlabelled texts, drops the same documents and fills in none.
    Null and empty texts go, repeated rows all stay, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("lang") if "lang" in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches):
            if shared.value.languages:
                found = pa.array(_identify(shared.value, texts, penalty)[0], pa.string())
                worded = pc.not_equal(found, UNDETERMINED)
                if place is not None:
                    given = rows.column(place)
                    rows = rows.set_column(place, rows.schema.field(place), pc.coalesce(given, found.cast(given.type)))
            else:
                worded = pa.array(_words(texts).counts > 0, pa.bool_())
            yield rows.filter(worded)

    return docs.mapInArrow(run, docs.schema)
