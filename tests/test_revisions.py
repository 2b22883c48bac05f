"""Revised cost documents, files that need splitting, and loads with nothing in them."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from viatico.plans import refresh, revisions, staging
from viatico.plans.schemas import COSTS_KEY
from viatico.session import Workspace
from viatico.sources.envelope import parse_files, scan_envelopes

LINES = "doc_line_id bigint, collection string, file_name string, line_no int, arrived_at timestamp, body string"
AGING = "id_pais string, nombre_pais string, capital string, continente string, region string, poblacion string, tasa_de_envejecimiento string"


def line(doc_id, pais, day, low=None, body=None):
    costs = {COSTS_KEY: {"comida": {"precio_bajo_usd": low}}} if low else {}
    return doc_id, "asia", "f", 1, dt.datetime(2026, 1, day), body or json.dumps({"pais": pais, **costs})


def counting(df, seen):
    """The rows of ``df``; each time that a text is read, ``seen`` grows by one."""
    def read(text):
        seen.add(1)
        return text
    return df.withColumn("body", F.udf(read, "string").asNondeterministic()("body"))


@pytest.mark.parametrize("ranges", [1, 7])
def test_history_and_newest_document(spark, scratch_dir, ranges):
    exports = spark.createDataFrame([line(1, "A", 2, 5), line(9, "A", 3, 5), line(2, "B", 1), line(3, " ", 1)], LINES)
    revised = spark.createDataFrame([line(4, "A", 3, 7), line(5, "A", 9, body="{"), line(6, "A", 1)], LINES)
    documents = revisions.accepted_documents(exports, revised)
    got = [(r.pais, r.revision, r.source, r.doc_line_id, r.changed) for r in revisions.history(documents, Workspace(spark, scratch_dir, "viatico_test_history"), ranges).orderBy("pais", "revision").collect()]
    low = ["costo_bajo_comida"]
    assert got == [("A", 1, "cost_revisions", 6, []), ("A", 2, "cost_docs", 1, low), ("A", 3, "cost_docs", 9, []),
                   ("A", 4, "cost_revisions", 4, low), ("B", 1, "cost_docs", 2, [])]
    assert {r.pais: (r.doc_line_id, r.costo_bajo_comida) for r in revisions.newest(documents).collect()} == {"A": (4, 7.0), "B": (2, None)}


def test_revised_country_is_published_once(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir, "viatico_test_revisions")
    prices = spark.createDataFrame([(1, "p", '[{"pais": "A", "precio_big_mac_usd": 3}]')], "file_id bigint, file_name string, body string")
    aging = spark.createDataFrame([("1", "A", None, None, None, None, "8.5")], AGING)
    sources = refresh.Sources(spark.createDataFrame([line(1, "A", 2, 5), line(2, "A", 3, 6)], LINES), prices, aging)
    published = refresh.latest_refresh(sources, spark.createDataFrame([line(3, "A", 4, 7), line(4, "A", 5, body="[]")], LINES), ws)
    rows = spark.read.parquet(published.path).collect()
    assert [(r.pais, r.costo_bajo_comida, r.precio_big_mac_usd) for r in rows] == [("A", 7.0, 3.0)]


def test_price_files_are_parsed_once(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)
    files = spark.createDataFrame([
        (1, "p", '[{"_id": 1, "pais": "A"}, {"_id": 2}]'), (2, "q", '{"n": [], "m": [{"_id": 1}]}'), (3, "r", '{"n": 3, "m": [{"_id": 1}], "o": [5]}')],
        "file_id bigint, file_name string, body string")
    load = staging.load_price_collection(counting(files, seen), Workspace(spark, scratch_dir, "viatico_test_prices_once"))
    assert (load.collection.rows, [tuple(r) for r in load.rejected.collect()]) == (2, [(3, 0)])
    assert seen.value == 3


def test_cost_lines_are_parsed_once_for_the_newest_revision(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)
    prices = spark.createDataFrame([(1, "p", '[{"pais": "A", "precio_big_mac_usd": 3}]')], "file_id bigint, file_name string, body string")
    aging = spark.createDataFrame([("1", "A", None, None, None, None, "8.5")], AGING)
    exports, revised = [spark.createDataFrame([line(i, "A", i, i), line(i + 1, "A", 9, body="[]")], LINES) for i in (1, 3)]
    ws = Workspace(spark, scratch_dir, "viatico_test_lines_once")
    published = refresh.latest_refresh(refresh.Sources(counting(exports, seen), prices, aging), counting(revised, seen), ws)
    assert [r.costo_bajo_comida for r in spark.read.parquet(published.path).collect()] == [3.0]
    assert seen.value == 4


def test_one_bad_document_does_not_lose_its_file(spark):
    files = spark.createDataFrame([
        (1, '[{"pais": "A"}, {"pais": "B", "pais": "C"}, null, "x", {"pais": "D"}]'), (2, '[{"pais": "A"}] <html>'),
        (3, None), (4, '[{"pais": "A"}'), (5, '[]')], "file_id bigint, body string")
    assert {r.file_id: r.n for r in scan_envelopes(files).groupBy("file_id").agg(F.count("*").alias("n")).collect()} == {1: 5}
    assert {r.file_id: r.status for r in parse_files(files).collect()} == {1: None, 2: "unreadable", 3: "missing", 4: "unreadable", 5: None}


def test_loads_without_rows(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir, "viatico_test_no_rows")
    files = spark.createDataFrame([(1, "p", None)], "file_id bigint, file_name string, body string")
    assert staging.load_price_collection(files, ws).collection.rows == 0
    assert staging.stage_cost_documents(spark.createDataFrame([], LINES), ws).accepted.count() == 0
