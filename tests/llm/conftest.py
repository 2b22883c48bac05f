"""Small document tables for the tests; every text is made up."""

import random

import pytest

# Columns that share names with what the operators add.
CLASHING = "doc_id long, text string, lang string, source string, n_chars long, score double, row long, ids string, shard int, host string"


def clashing_row(doc_id, text, lang="en", source="s0"):
    return doc_id, text, lang, source, len(text or ""), None, 7, "x", 3, "h"


@pytest.fixture(scope="session")
def odd_texts():
    rng = random.Random(5)
    words = "the of and to in é ñandú straße token license 42 it's don't a-b x_y 中文 МИР   ### 'll".split(" ")
    made = ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "  ", ", "]) for _ in range(rng.randrange(1, 120)))
            for _ in range(60)]
    return [None, "", " ", "\n\n", "\x00 a\x00b", "...", "12 34", "one", "A" * 5000, "tail\n", *made,
            "same line here\n" * 40, " ".join(rng.choice("abcdefgh") for _ in range(30_000)), made[3], made[3]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Odd texts under clashing columns, with a repeated row and nulls in every column but the id."""
    rows = [clashing_row(i, t) for i, t in enumerate(odd_texts)]
    rows += [rows[12], (len(rows), "nulls around here", *[None] * 8)]
    return spark.createDataFrame(rows, CLASHING).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], CLASHING)
