"""Hand-made rows for each dirty case the extracts must handle."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from viatico.functions.columns import drop_join_collisions, normalize_header, normalize_headers
from viatico.functions.text import fold_text, strip_key
from viatico.operators.quality import preview
from viatico.plans import costs, extract, staging
from viatico.plans.integrate import integrate, join_costs_prices
from viatico.plans.schemas import COST_COLUMNS
from viatico.sources.csv import read_sheets
from viatico.sources.envelope import field_count, parse_files, scan_envelopes

COSTS = "costos_diarios_estimados_en_dólares"
TS = datetime(2026, 1, 1)


def lines(spark, bodies):
    rows = [(i + 1, "europa", "europa/export_20260101T0000_x.jsonl", i + 1, TS, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_line_id bigint, collection string, file_name string, line_no int, "
                                       "arrived_at timestamp, body string")


def reasons(spark, bodies):
    df = costs.classify_lines(lines(spark, bodies), keep=["doc_line_id"])
    return [r.reason for r in df.orderBy("doc_line_id").collect()]


def test_rejection_reasons_in_order(spark):
    bodies = [
        "", "   ", '{"pais": "A"', '{"pais": NaN}', "null", "[1, 2]", "42",
        '{"pais": "A", "pais": "B"}', '{"pais": "A", "x": {"k": 1, "k": 2}}',
        '{"país": null, "pais": "A"}', '{"pais": 7}',
        f'{{"pais": "A", "{COSTS}": null}}', f'{{"pais": "A", "{COSTS}": 5}}',
        f'{{"pais": "A", "{COSTS}": {{"comida": 5}}}}', f'{{"pais": "A", "{COSTS}": {{"hospedaje": null}}}}',
        "[{\"k\": 1, \"k\": 2}]", "{}", '{"pais": "A"}',
        '{"pais": "A"} xyz', '{"pais": "A"}{"pais": "B"}', "{'pais': 'A'}", '{"pais": "A\tB"}', ' {"pais": "A"} ',
    ]
    assert reasons(spark, bodies) == [
        "not_json", "not_json", "not_json", "not_json", "not_object", "not_object", "not_object",
        "repeated_key", "repeated_key", "bad_country", "bad_country",
        "bad_costs", "bad_costs", "bad_category", "bad_category", "not_object", None, None,
        "not_json", "not_json", "not_json", "not_json", None,
    ]


def test_field_resolution_and_defaults(spark):
    bodies = [
        '{"país": "A", "pais": "B"}',
        '{"pais": "A", "región": null, "region": "X"}',
        "{}",
        f'{{"pais": "\\tPerú\\u00a0\\n", "{COSTS}": {{"comida": {{"precio_bajo_usd": 5}}}}}}',
        '{"pais": "A", "población": 12, "poblacion": 99, "continente": null}',
    ]
    df = extract.extract_costs(lines(spark, bodies)).orderBy("doc_line_id").collect()
    assert df[0].pais == "A"
    assert df[1].region is None
    assert (df[2].pais, df[2].continente, df[2].region, df[2].capital, df[2].poblacion) == ("", "", "", "", None)
    assert df[3].pais == "Perú"
    cost_values = [df[3][c] for c in costs.COST_PATHS]
    assert cost_values.count(None) == 11 and df[3].costo_bajo_comida == 5.0
    assert df[4].poblacion == 12.0 and df[4].continente is None


def test_envelopes(spark):
    files = spark.createDataFrame([
        (1, '[{"a":1},{"a":2}]'), (2, '{"n":1,"z":[{"a":1}],"b":[{"a":2}]}'), (3, '{"z":[],"b":[{"a":2}]}'),
        (4, '{"a":1}'), (5, "42"), (6, None), (7, "[1,"), (8, "null"), (9, "[]"),
        (10, '{\n  "fuente": "x",\n  "paises": [\n    {"pais": "A"}, 3\n  ]\n}'),
    ], "file_id bigint, body string")
    docs = scan_envelopes(files).select("file_id", "position", F.to_json("doc").alias("j"),
                                        field_count(F.col("doc")).alias("fields"))
    got = [tuple(r) for r in docs.orderBy("file_id", "position").collect()]
    assert got == [(1, 0, '{"a":1}', 1), (1, 1, '{"a":2}', 1), (2, 0, '{"a":1}', 1), (4, 0, '{"a":1}', 1),
                   (10, 0, '{"pais":"A"}', 1), (10, 1, "3", None)]
    status = {r.file_id: r.status for r in parse_files(files).collect()}
    assert status[6] == "missing" and status[7] == "unreadable" and status[1] is None


def test_repeated_ids_keep_the_first(spark):
    files = spark.createDataFrame([
        (2, '[{"_id": "x", "pais": "B"}, {"pais": "C"}, {"pais": "C"}]'),
        (1, '[{"_id": {"$oid": "x"}, "pais": "A"}, {"_id": "x", "pais": "A2"}]'),
    ], "file_id bigint, body string")
    got = {(r.file_id, r.position): r.status for r in staging.price_documents(files).collect()}
    assert got == {(1, 0): "loaded", (1, 1): "loaded", (2, 0): "rejected", (2, 1): "loaded", (2, 2): "loaded"}


def test_price_extract_rules(spark):
    files = spark.createDataFrame([(1, '[{"pais": "  ", "precio_big_mac_usd": 3}, {"país": null, "pais": "A"}, '
                                       '{"pais": 5}, {"pais": " Perú ", "precio_big_mac_usd": "4"}, '
                                       '{"país": "Q", "precio_big_mac_usd": 2.5}]')], "file_id bigint, body string")
    docs = staging.price_documents(files)
    kept = [tuple(r) for r in extract.extract_prices(docs).orderBy("position").collect()]
    assert kept == [(1, 3, "Perú", None), (1, 4, "Q", 2.5)]
    rejected = [tuple(r) for r in extract.price_rejects(docs).orderBy("position").collect()]
    assert rejected == [(1, 0, "blank_country"), (1, 1, "bad_country"), (1, 2, "bad_country")]


def test_columnar_price_extract_needs_one_spelling(spark):
    one = staging.price_documents(spark.createDataFrame(
        [(1, '[{"pais": "  ", "precio_big_mac_usd": 3}, {"pais": null}]')], "file_id bigint, body string"))
    assert [tuple(r)[2:] for r in extract.extract_prices_columnar(one).orderBy("position").collect()] == [
        ("", 3.0), (None, None)]
    both = staging.price_documents(spark.createDataFrame(
        [(1, '[{"pais": "A"}, {"país": "B"}]')], "file_id bigint, body string"))
    with pytest.raises(extract.AmbiguousCountryColumn):
        extract.extract_prices_columnar(both)


def test_headers_and_whitespace(spark):
    assert normalize_header(" Nombre  País ") == "nombre__país"
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int"))
    df = spark.createDataFrame([("　 x y\u0085\x1c",), ("​z",)], "s string")
    assert [r.t for r in df.select(strip_key("s").alias("t")).collect()] == ["x y", "​z"]
    assert fold_text("Perú") == fold_text("PERU") == fold_text("Perú") == "peru"


def test_joining_tables_that_share_names(spark):
    left, right = spark.createDataFrame([(1, "a", 2)], "k int, x string, y int"), spark.createDataFrame([(1, "b")], "k int, x string")
    a, b = drop_join_collisions(left, right, ["k"])
    assert (a.columns, b.columns) == (["k", "y"], ["k"])
    assert [r.k for r in preview(spark.createDataFrame([(3,), (1,), (2,)], "k int"), 2, ["k"]).collect()] == [1, 2]


def test_sheets_from_csv(spark, scratch_dir):
    for name, text in {"a": 'Id,Nombre Pais\n1,"x\ny"\n2,NA\n', "b": "id,v\n3,1.5\n"}.items():
        with open(f"{scratch_dir}/{name}.csv", "w") as f:
            f.write(text)
    df = read_sheets(spark, {name: f"{scratch_dir}/{name}.csv" for name in "ab"})
    assert df.dtypes == [("sheet", "string"), ("id", "bigint"), ("nombre_pais", "string"), ("v", "double")]
    assert sorted(map(tuple, df.collect())) == [("a", 1, "x\ny", None), ("a", 2, None, None), ("b", 3, None, 1.5)]


def test_sheet_typing_and_failures(spark):
    # Cells as a spreadsheet export writes them; made up for the test.
    cells = spark.createDataFrame([
        (" 1", "A", "NA", "", "N/A", "1.5e+03", "12.50"),
        ("2", " B ", "null", "Asia", "x", "abc", None),
        ("3", "NULL", "#N/A", "None", "", "7", "-nan"),
    ], "id_pais string, nombre_pais string, capital string, continente string, region string, "
       "poblacion string, tasa_de_envejecimiento string")
    sheet = staging.aging_sheet(cells)
    got = [tuple(r) for r in sheet.rows.orderBy("id_pais").collect()]
    assert got == [(1, "A", None, None, None, 1500.0, 12.5), (2, " B ", None, "Asia", "x", None, None),
                   (3, None, None, None, None, 7.0, None)]
    prof = {r.column: (r.nulls, r.failures) for r in sheet.profile.collect()}
    assert prof["poblacion"] == (1, 1) and prof["nombre_pais"] == (1, 0) and prof["tasa_de_envejecimiento"] == (2, 0)


def test_population_sheet_whole_dollars(spark):
    cells = spark.createDataFrame([("a", "12", "12.5"), ("b", "3", " 7 ")],
                                  "_id string, poblacion string, costo_bajo_hospedaje string")
    sheet = staging.population_sheet(cells)
    got = [tuple(r) for r in sheet.rows.orderBy("_id").collect()]
    assert got == [("a", None, None, 12.0, None, None, None, None), ("b", None, None, 3.0, 7, None, None, None)]
    prof = {r.column: r.failures for r in sheet.profile.collect()}
    assert prof["costo_bajo_hospedaje"] == 1 and prof["continente"] == 0


def test_wrapper_files_with_repeated_keys_keep_their_documents(spark):
    bodies = [
        '{"note": "[x]", "quote": "a\\"[", "rows": [{"a": 1}, {"a": 1, "a": 2}, {"a": "~q"}]}',
        '{"n": 1, "n": 2, "rows": [{"b": "\\u00e9"}]}',
        '{"n": 1, "n": 2}',
        '{"n": 1, "n": 2, "rows": []}',
        '{"n": 1, "n": 2, "rows": [',
    ]
    files = spark.createDataFrame(list(enumerate(bodies)), "file_id long, body string")
    found = {r.file_id: (r.status, [json.loads(d) for d in r.docs or []]) for r in parse_files(files).selectExpr(
        "file_id", "status", "transform(documents, d -> to_json(d)) as docs").collect()}
    assert found == {
        0: (None, [{"a": 1}, '{"a":1,"a":2}', {"a": "~q"}]),
        1: (None, [{"b": "é"}]),
        2: (None, ['{"n": 1, "n": 2}']),
        3: (None, []),
        4: ("unreadable", []),
    }


def test_a_dominant_country_is_dealt_to_many_tasks(spark):
    names = {"spark.sql.shuffle.partitions": "40", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        blank = [f"cast(null as double) as {c}" for c in [*COST_COLUMNS, "poblacion"]]
        pais = "if(id % 10 < 7, 'A', concat('P', id % 50)) as pais"
        costs = spark.range(8000).selectExpr("id as doc_line_id", pais, "'' as continente", "'' as region", "'' as capital", *blank)
        prices = spark.range(60).selectExpr("id as file_id", "0 as position", "if(id < 50, concat('P', id), 'A') as pais",
                                            "double(id) as precio_big_mac_usd")
        aging = prices.selectExpr("pais as nombre_pais", "1.0D as tasa_de_envejecimiento").distinct()
        joined = integrate(costs, prices, aging)
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 5600 * 10 + 2400
        assert max(per_task) < 0.15 * sum(per_task)
        # The same with the price documents as the longer side.
        many = spark.range(5000).selectExpr("id as file_id", "0 as position", "'A' as pais", "double(id) as precio_big_mac_usd")
        pairs = join_costs_prices(costs.where("doc_line_id < 5"), many)
        per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 25_000 and max(per_task) < 0.15 * sum(per_task)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
