"""Files read split by split hold what a parser of the whole text finds."""

import json
import os
import random

import pytest

from viatico.session import Workspace
from viatico.sources.json_files import read_json_files


def documents_of(text):
    """The documents of a file's text, or None if it is no JSON."""
    try:
        root = json.loads(text, parse_constant=lambda name: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    if isinstance(root, dict):
        lists = [value for value in root.values() if isinstance(value, list)]
        return lists[0] if lists else [root]
    return root if isinstance(root, list) else []


def written(folder, texts):
    os.makedirs(folder)
    for name, text in texts.items():
        with open(f"{folder}/{name}.json", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def scanned(spark, folder, ws):
    found = read_json_files(spark, folder, ws)
    documents = {}
    rows = found.documents.selectExpr("file", "position", "to_json(doc) as doc").collect()
    for r in sorted(rows, key=lambda r: r.position):
        documents.setdefault(os.path.basename(r.file).removesuffix(".json"), []).append((r.position, json.loads(r.doc)))
    return documents, {os.path.basename(r.file).removesuffix(".json") for r in found.unreadable.collect()}


def check(spark, folder, texts, ws):
    documents, unreadable = scanned(spark, written(folder, texts), ws)
    for name, text in texts.items():
        expected = documents_of(text)
        assert (name in unreadable) == (expected is None), text
        assert documents.get(name, []) == list(enumerate(expected or [])), text


@pytest.fixture()
def small_splits(spark):
    """Splits of some 900 bytes, so that every long text crosses many."""
    names = {"spark.sql.files.maxPartitionBytes": "900b", "spark.sql.files.openCostInBytes": "1b"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


TEXTS = [
    "[]", " [ ] ", "[1]", "[[1, 2], [], [[3]], {\"a\": [4, 5]}]", "{}", "7", '"a, [b"', "null", "true", " \n",
    '{"a": 1}', '{"a": {"b": [1, 2]}, "c": "[x, y]"}', '{"n": 2, "rows": [{"a": 1}, {"a": [2, 3]}], "more": [4, 5]}',
    '{"rows": [], "more": [1]}', '{"a": {"x": [1]}, "rows": [{"k": "}],["}, "two"]}',
    # Deliberately broken texts.
    "[1,]", "[,1]", "[1,,2]", "[1", "1]", "[1]]", "[1][2]", "[1],", '{"a": [1}', '[{"a": 1]', '{"rows": [1] "b": 2}', '{"rows": [1],}',
    '[{"a": NaN}]', "[1] x", '["a]', '{"a": [1], "b": [2,]}',
]


def test_small_texts(spark, scratch_dir):
    ws = Workspace(spark, f"{scratch_dir}/ws", "json_small")
    check(spark, f"{scratch_dir}/files", {f"t{i}": text for i, text in enumerate(TEXTS)}, ws)


def test_long_texts_over_many_splits(spark, small_splits, scratch_dir):
    rng = random.Random(6)
    strings = ["", ",", "\\", '"', '\\",', "[{", "}],", "é\n", "a" * 90, ", ]" * 30]

    def value(depth):
        kind = rng.randrange(6 if depth < 3 else 3)
        if kind == 0:
            return rng.choice([None, True, 1.5, -3])
        if kind < 3:
            return rng.choice(strings)
        if kind < 5:
            return {rng.choice(strings) + str(k): value(depth + 1) for k in range(rng.randrange(4))}
        return [value(depth + 1) for _ in range(rng.randrange(4))]

    texts = {}
    for i in range(3):
        rows = [value(1) for _ in range(50)]
        texts[f"list{i}"] = json.dumps(rows, indent=rng.choice([None, 2]), ensure_ascii=i % 2 == 0)
        texts[f"object{i}"] = json.dumps({"note": {"of": value(2)}, "rows": rows, "last": value(2)})
        texts[f"cut{i}"] = texts[f"list{i}"][:-rng.randrange(1, 40)]
    ws = Workspace(spark, f"{scratch_dir}/ws", "json_long")
    folder = f"{scratch_dir}/files"
    check(spark, folder, texts, ws)
    assert spark.read.option("lineSep", ",").text(folder).rdd.getNumPartitions() > 3 * len(texts)


def test_a_repeated_key_costs_no_other_document(spark, scratch_dir):
    ws = Workspace(spark, f"{scratch_dir}/ws", "json_repeats")
    folder = written(f"{scratch_dir}/files", {"wrapper": '{"n": 1, "n": 2, "rows": [{"a": 1}, {"a": 1, "a": 2}, {"a": 3}]}'})
    documents, unreadable = scanned(spark, folder, ws)
    assert not unreadable
    assert documents["wrapper"] == [(0, {"a": 1}), (1, '{"a": 1, "a": 2}'), (2, {"a": 3})]
