"""Near duplicates by consistent weighted sampling of TF-IDF shingles.

A text is a set of five-word shingles, each weighted by how often it occurs and by how
rare its words are in the corpus.  Improved consistent weighted sampling draws shingles
so that two texts draw the same one with the probability of their weighted Jaccard
similarity.  Texts that agree in a band of draws are candidates, and candidates are
compared by that similarity itself.

Shingles are dealt to as many bins as there are draws, and each bin gives one, so every
shingle is sampled once and not once a draw; an empty bin borrows from another.
Word rarity comes from counts in a table of fixed size: its buckets are shared by words
of the same hash, which only evens out the weights of rare words.

Large groups stay cheap.  Texts with equal words are one text from the start, and the
members of a band's bucket are first compared with two of them, chosen at random, which
joins most of a large class.  What is left over is compared with the most typical text of
that class.  The texts of buckets that then hold several classes are compared exactly: two
similar texts share one of their rarest shingles, so every pair of different classes that
does is compared, unless the weights rule out that it is similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatico.llm import arrays, storage
from viatico.llm.bitmap import mark
from viatico.llm.components import components

_BUCKETS = 1 << 18
_STEP = math.log(1.05)  # texts are grouped by weight in steps of 5 %
_ROUNDING = 1 - 1e-6  # leaves room for the last digits of sums


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def word_weights(texts: DataFrame) -> np.ndarray:
    """Weight of each bucket of words, from 1 for words in every text to 2 for the rarest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, np.int64)
        rows = 0
        for batch, texts in arrays.chunks(batches):
            words = arrays.cut(texts, arrays.FOLDED)
            total += np.bincount(np.unique(words.texts << 18 | _buckets(words.hashes)) & (_BUCKETS - 1), minlength=_BUCKETS)
            rows += batch.num_rows
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], rows))],
                                         ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    buckets, n = np.asarray(table["bucket"]), np.asarray(table["n"])
    frequency = np.zeros(_BUCKETS)
    frequency[buckets[buckets >= 0]] = n[buckets >= 0]
    rows = int(n[buckets < 0].sum())
    return (1 + np.log((1 + rows) / (1 + np.minimum(frequency, rows))) / np.log(2 + rows)).astype(np.float32)


def shingles(texts: pa.Array, weights: np.ndarray, size: int) -> tuple[arrays.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, and the distinct shingles of each text: text, hash, TF-IDF weight.

    A text of fewer words than a shingle is one shingle.
    """
    words = arrays.cut(texts, arrays.FOLDED)
    hashes, at = arrays.windows(words, size)
    rarity = np.concatenate([[0], np.cumsum(weights[_buckets(words.hashes)], dtype=np.float64)])
    of, idf = words.texts[at], (rarity[at + size] - rarity[at]) / size
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    for text in short.tolist():
        a, b = words.first[text:text + 2]
        whole = np.uint64(b - a)
        for h in words.hashes[a:b]:
            whole = arrays.mix(np.array([whole ^ h]))[0]
        hashes, of = np.append(hashes, whole), np.append(of, text)
        idf = np.append(idf, (rarity[b] - rarity[a]) / (b - a))
    keys = hashes ^ arrays.mix(of.astype(np.uint64) + np.uint64(1))
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return words, of[first], hashes[first], counts * idf[first]


def _uniform(hashes: np.ndarray, draw: int) -> np.ndarray:
    """A number in (0, 1) for each hash, another for each draw."""
    mixed = arrays.mix(hashes + np.uint64(draw * 0x9E3779B97F4A7C15 % (1 << 64)))
    return ((mixed >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


def samples(n: int, of: np.ndarray, hashes: np.ndarray, weights: np.ndarray, draws: int) -> np.ndarray:
    """Consistent weighted samples of the shingles of n texts, as (n, draws) hashes; 0 without any."""
    r = -np.log(_uniform(hashes, 1) * _uniform(hashes, 2))
    c = -np.log(_uniform(hashes, 3) * _uniform(hashes, 4))
    beta = _uniform(hashes, 5)
    level = np.floor(np.log(weights) / r + beta)
    rank = np.log(c) - r * (level - beta) - r
    place = of * draws + (arrays.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(draws)).astype(np.int64)
    least = np.full(n * draws, np.inf)
    np.minimum.at(least, place, rank)
    drawn = rank == least[place]
    out = np.zeros(n * draws, np.uint64)
    out[place[drawn]] = arrays.mix(hashes[drawn] + level[drawn].astype(np.int64).view(np.uint64)) | np.uint64(1)
    out = out.reshape(n, draws)
    filled = out != 0
    lacking = filled.any(axis=1)[:, None] & ~filled
    rows, bins = np.nonzero(lacking)
    step = 1
    while len(rows):
        # Each bin tries the others in an order of its own, the same for every text.
        other = (bins * 7919 + step * (2 * bins + 1)) % draws if step <= draws else (bins + step) % draws
        ready = filled[rows, other]
        out[rows[ready], bins[ready]] = out[rows[ready], other[ready]]
        rows, bins, step = rows[~ready], bins[~ready], step + 1
    return out


def _signatures(shared, size: int, bands: int, rows_per_band: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches):
            n = len(texts)
            words, of, hashes, weights = shingles(texts, shared.value, size)
            drawn = samples(n, of, hashes, weights, bands * rows_per_band).reshape(n, bands, rows_per_band)
            keys = np.tile(np.arange(bands, dtype=np.uint64), (n, 1))
            for k in range(rows_per_band):
                keys = arrays.mix(keys * np.uint64(3) + drawn[:, :, k])
            place = np.arange(len(words.starts), dtype=np.uint64) - words.first[:-1].astype(np.uint64)[words.texts]
            copy = [arrays.per_text(arrays.mix(words.hashes + place * np.uint64(k)).view(np.int64), words.first)
                    for k in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)]
            wordless = words.counts == 0
            yield pa.RecordBatch.from_arrays([
                rows.column(0), *(pa.array(x, pa.int64(), mask=wordless) for x in copy),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(bands * ~wordless)]), pa.int32()),
                                         pa.array(keys[~wordless].ravel().view(np.int64)))],
                ["doc_id", "copy_a", "copy_b", "bands"])
    return run


def _similarity(shared, size: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches, text="text_a", limit=arrays.CHUNK_BYTES // 2):
            n = rows.num_rows
            others = next(arrays.chunks(iter([rows]), text="text_b", limit=1 << 62))[1]
            sides = []
            for side in (texts, others):
                _, of, hashes, weights = shingles(side, shared.value, size)
                sides.append((hashes ^ arrays.mix(of.astype(np.uint64) + np.uint64(1)), of, weights))
            (keys_a, of_a, a), (keys_b, of_b, b) = sides
            _, i, j = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
            both = np.bincount(of_a[i], weights=np.minimum(a[i], b[j]), minlength=n)
            either = np.bincount(of_a, weights=a, minlength=n) + np.bincount(of_b, weights=b, minlength=n) - both
            # The sums are of rounded weights, so leave room for the last digits.
            yield rows.select(["a", "b"]).filter(pa.array(both >= (least - 1e-9) * np.maximum(either, 1e-9)))
    return run


def _relabel(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of buckets with the classes found for them."""
    return (members.join(found, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "class_id").alias("class_id"), "band"))


def _mixed(members: DataFrame) -> DataFrame:
    """Texts of the buckets that hold more than one class and may have pairs not yet compared."""
    several = members.groupBy("band").agg(F.count("*").alias("n"), F.min("class_id").alias("low"),
                                          F.max("class_id").alias("high")).filter("n > 3 and low < high")
    return members.join(several.select("band"), "band", "left_semi").select("doc_id", "class_id").distinct()


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs of each bucket's members with two of them, chosen by a hash.

    The hash is of the text alone, so a group of copies has much the same partners in all bands.
    """
    order = F.struct(F.xxhash64("doc_id").alias("order"), "doc_id")
    chosen = (members.groupBy("band").agg(F.array(F.min(order), F.max(order)).alias("chosen"), F.count("*").alias("n"))
              .filter("n > 1").select("band", "chosen"))
    return (members.join(chosen, "band").select("doc_id", F.explode("chosen.doc_id").alias("other"))
            .filter("doc_id != other")
            .select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct())


def _strays(members: DataFrame) -> DataFrame:
    """Pairs of each mixed bucket's members outside its largest class with the most typical text of that class.

    A typical text shares its buckets with many others.  Copies that were changed too much to be like
    each other are often like it.
    """
    mixed = (members.groupBy("band").agg(F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
             .filter("low < high").select("band", "n"))
    members = members.join(mixed, "band")
    members = members.join(members.groupBy("doc_id").agg(F.sum("n").alias("typical")), "doc_id")
    largest = (members.groupBy("band", "class_id")
               .agg(F.count("*").alias("n"), F.max(F.struct("typical", F.xxhash64("doc_id"), "doc_id")).alias("centre"))
               .groupBy("band").agg(F.max_by(F.struct(F.col("class_id").alias("largest"), F.col("centre.doc_id").alias("other")), "n")
                                    .alias("found")).select("band", "found.*"))
    return (members.join(largest, "band").filter("class_id != largest")
            .select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct())


def _shingle_counts(texts: DataFrame, shared, size: int) -> np.ndarray:
    """How often the shingles of each hash bucket occur, once a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, np.int64)
        for _, part in arrays.chunks(batches):
            total += np.bincount(_buckets(shingles(part, shared.value, size)[2]), minlength=_BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    table = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_BUCKETS, np.int64)
    counts[np.asarray(table["bucket"])] = np.asarray(table["n"])
    return counts


def _rarest(shared, counts, size: int, similarity: float):
    """The rarest shingles of each text, and the weight from each one on, in order of rarity.

    They end where the rest weighs less than ``similarity`` of the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrays.chunks(batches):
            _, of, hashes, weights = shingles(texts, shared.value, size)
            order = np.lexsort((hashes, counts.value[_buckets(hashes)], of))
            of, hashes, weights = of[order], hashes[order], weights[order]
            totals = np.bincount(of, weights=weights, minlength=len(texts))
            rest = np.cumsum(totals)[of] - (np.cumsum(weights) - weights)
            rare = rest >= similarity * _ROUNDING * totals[of]
            of = of[rare]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(of)), rows.column(1).take(pa.array(of)), pa.array(totals[of]),
                 pa.array(hashes[rare].view(np.int64)), pa.array(rest[rare])],
                ["doc_id", "class_id", "weight", "shingle", "rest"])
    return run


def _within_reach(rare: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different classes that can be similar enough, by their rarest shingles.

    What two texts share weighs at most the rest from their first common shingle on, and
    has to weigh ``share`` of both together.  Texts meet by shingle and by the steps of
    both weights, so a passage of many texts brings together only those that it makes up
    almost wholly.  The largest class of a meeting is not compared with itself.
    """
    share = similarity / (1 + similarity) * _ROUNDING
    reach = math.ceil(-math.log(similarity) / _STEP + 1e-6)
    step = F.floor(F.log("weight") / _STEP).cast("int")
    met = (rare.withColumn("step", step).withColumn("other", F.explode(F.sequence(step - reach, step + reach)))
           .filter(F.col("rest") >= share * (F.col("weight") + F.exp(F.col("other") * _STEP)))
           .select("doc_id", "class_id", "weight", "rest", "step", "other",
                   F.xxhash64("shingle", F.least("step", "other"), F.greatest("step", "other")).alias("key")))
    largest = (met.groupBy("key", "class_id").count().groupBy("key")
               .agg(F.max_by("class_id", "count").alias("largest"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    met = storage.materialize(met.join(largest, "key"), "meetings")
    x, y = met.filter("class_id != largest").alias("x"), met.alias("y")
    return (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.step") == F.col("y.other"))
                   & (F.col("x.other") == F.col("y.step")) & (F.col("x.class_id") != F.col("y.class_id"))
                   & (F.least("x.rest", "y.rest") >= share * (F.col("x.weight") + F.col("y.weight"))))
            .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct())


def _linked(docs: DataFrame, pairs: DataFrame, shared, size: int, similarity: float) -> DataFrame:
    """The pairs whose texts are similar enough."""
    texts = mark(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "paired").filter("paired")
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(_similarity(shared, size, similarity), "a long, b long"))


def classify(docs: DataFrame, similarity: float = 0.8, size: int = 5, bands: int = 25,
             rows_per_band: int = 5) -> DataFrame:
    """Class of near duplicates of every document: doc_id and class_id, its smallest doc_id.

    ``docs`` has doc_id and text; other columns are ignored.  Documents are in one class
    if a chain of texts leads from one to the other, each at least ``similarity`` to the
    next by weighted Jaccard.  Words are runs of letters, digits and non-ASCII characters,
    whatever their case.  A text without words is in a class of its own; repeated rows
    give a row each; texts under one doc_id share their links; no rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(word_weights(docs))
    signed = storage.materialize(docs.mapInArrow(
        _signatures(shared, size, bands, rows_per_band),
        "doc_id long, copy_a long, copy_b long, bands array<long>"), "signatures")

    copies = ["copy_a", "copy_b"]
    worded = signed.filter("copy_a is not null")
    first = storage.materialize(worded.groupBy(copies).agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first"))
                                .select(*copies, "first.*"), "distinct_texts")
    buckets = first.select("doc_id", F.col("doc_id").alias("class_id"), F.explode("bands").alias("band"))
    compared = storage.materialize(_candidates(buckets), "candidates")
    links = storage.materialize(_linked(docs, compared, shared, size, similarity), "links")
    found = components(links)
    strays = storage.materialize(_strays(_relabel(buckets, found)).join(compared, ["a", "b"], "left_anti"), "strays")
    compared = compared.union(strays)
    links = storage.materialize(links.union(_linked(docs, strays, shared, size, similarity)), "links")
    found = components(links)
    mixed = storage.materialize(_mixed(_relabel(buckets, found)), "mixed_texts")
    if not mixed.isEmpty():
        texts = mark(docs, mixed, "mixed").filter("mixed").join(mixed, "doc_id").select("doc_id", "class_id", "text")
        counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(texts, shared, size))
        rare = storage.materialize(texts.mapInArrow(
            _rarest(shared, counts, size, similarity),
            "doc_id long, class_id long, weight double, shingle long, rest double"), "rarest_shingles")
        pairs = storage.materialize(_within_reach(rare, similarity).join(compared, ["a", "b"], "left_anti"), "candidates")
        found = components(links.union(_linked(docs, pairs, shared, size, similarity)))

    classes = (first.select(*copies, F.col("doc_id").alias("first")).join(found, F.col("first") == F.col("node"), "left")
               .select(*copies, F.coalesce("component", "first").alias("class_id")))
    return (signed.select("doc_id", *copies).join(classes, copies, "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, that have the smallest doc_id of their class.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.  Takes the
    options of ``classify``.
    """
    classes = storage.materialize(classify(docs, **options), "classes")
    repeats = classes.filter("class_id != doc_id").select("doc_id").distinct()
    flag = "_".join(["repeat", *docs.columns])  # no column of the documents
    marked = mark(docs, repeats, flag)
    out = marked.filter(~F.col(flag)).union(marked.filter(F.col(flag)).join(repeats, "doc_id", "left_anti")
                                            .select(marked.columns)).drop(flag)
    repeated = classes.filter("class_id = doc_id").groupBy("doc_id").count().filter("count > 1")
    if repeated.filter("doc_id is not null").isEmpty():
        return out
    return out.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(out.filter("doc_id is null"))
