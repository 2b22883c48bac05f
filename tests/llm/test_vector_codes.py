import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from viatico.llm import queries, vector_codes


def reference_codes(rows, parts=8, entries=16, rounds=6):
    """(vec_id, code, error) per usable row and the codebooks, by comparing with every entry."""
    usable = sorted((r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)),
                    key=lambda r: r.vec_id)
    size = len(usable[0].embedding) // parts
    whole = [[math.floor(4096 * x) for x in r.embedding] for r in usable]
    cut = [[v[i * size:(i + 1) * size] for i in range(parts)] for v in whole]
    books = [[v[i] for v in cut[:entries]] for i in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(v[i], entry)), k) for k, entry in enumerate(books[i]))
                 for i in range(parts)] for v in cut]

    for _ in range(rounds):
        found = assign()
        for i in range(parts):
            for k in range(len(books[i])):
                own = [v[i] for v, f in zip(cut, found) if f[i][1] == k]
                if own:
                    books[i][k] = [sum(c) // len(own) for c in zip(*own)]
    return [(r.vec_id, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for r, f in zip(usable, assign())], books


def test_nearest_agrees_with_comparing_all():
    rng = np.random.default_rng(3)
    for spread in (2, 50, 10**6):
        entries = rng.integers(-spread, spread, (16, 5))
        entries[7] = entries[2]  # the lower index wins
        parts = np.concatenate([rng.integers(-2 * spread, 2 * spread, (400, 5)), entries])
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        found, best = vector_codes.nearest(parts, entries)
        assert (found == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


@pytest.fixture(scope="module")
def odd_vectors(spark):
    rng = np.random.default_rng(11)
    rows = [(i, [float(x) for x in rng.normal(size=8)], i % 3 or None, "x") for i in range(60)]
    rows += [(60, None, 1, "x"), (61, [1.0] * 7 + [None], 1, "x"), (62, [float("nan")] * 8, 1, "x"),
             (63, [1.0] * 7 + [float("-inf")], None, "x"), (64, [], 2, "x"), (65, [1.0] * 4, 2, "x"), rows[5], (66, rows[5][1], 2, None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(3)


def test_codes_of_odd_vectors(spark, odd_vectors):
    expected, books = reference_codes([r for r in odd_vectors.collect() if len(r.embedding or []) != 4], parts=4, entries=6)
    learned = vector_codes.learn(odd_vectors, parts=4, entries=6)
    assert learned.tolist() == books
    assert sorted((r.vec_id, r.code, r.error) for r in vector_codes.encode(odd_vectors, learned).collect()) == sorted(expected)


def test_fewer_vectors_than_entries_are_kept_exactly(spark, odd_vectors):
    few = odd_vectors.filter("vec_id < 4")
    codes = vector_codes.encode(few, vector_codes.learn(few, parts=2)).collect()
    assert len(codes) == 4 and {r.error for r in codes} == {0}


def test_no_vectors(spark, odd_vectors):
    nothing = odd_vectors.filter("embedding is null")
    assert vector_codes.learn(nothing) is None
    assert vector_codes.encode(nothing, None).count() == 0


def test_uneven_parts_are_refused(spark, odd_vectors):
    with pytest.raises(ValueError, match="3 equal parts"):
        vector_codes.learn(odd_vectors, parts=3)


def test_registered_query(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    codes, books = reference_codes(rows)
    labels, by_label = {r.vec_id: r.label for r in rows}, defaultdict(int)
    for vec_id, _, error in codes:
        by_label[labels[vec_id]] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert sorted(tuple(r) for r in queries.compressed_vectors(spark, small_dir).collect()) == sorted(
        (vec_id, code, error, by_label[labels[vec_id]], digest) for vec_id, code, error in codes)
