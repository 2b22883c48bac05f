"""Publishing keeps the old table on failure; exports round-trip exactly."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from viatico.plans import refresh
from viatico.plans.schemas import WAREHOUSE_SCHEMA, WAREHOUSE_TABLE
from viatico.session import Workspace
from viatico.sinks.records import read_records, write_records
from viatico.sinks.snapshots import LoadRejected, current_location, replace_table

COSTS = "costos_diarios_estimados_en_dólares"
TS = datetime(2026, 3, 1)


def sources(spark, cost_bodies, price_body, names):
    cost_lines = spark.createDataFrame(
        [(i + 1, "asia", "asia/export_20260301T0000_a.jsonl", i + 1, TS, b) for i, b in enumerate(cost_bodies)],
        "doc_line_id bigint, collection string, file_name string, line_no int, arrived_at timestamp, body string")
    price_files = spark.createDataFrame([(1, "big_mac/a.json", TS, price_body)],
                                        "file_id bigint, file_name string, arrived_at timestamp, body string")
    aging = spark.createDataFrame([(str(i + 1), n, "", "", "", "", "10.5") for i, n in enumerate(names)],
                                  "id_pais string, nombre_pais string, capital string, continente string, "
                                  "region string, poblacion string, tasa_de_envejecimiento string")
    return refresh.Sources(cost_lines, price_files, aging)


def doc(country, lodging=10.0):
    return f'{{"pais": "{country}", "continente": "Asia", "{COSTS}": {{"hospedaje": {{"precio_promedio_usd": {lodging}}}}}}}'


def test_refresh_publishes_and_failed_refresh_keeps_old_table(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir, "viatico_test_refresh")
    good = sources(spark, [doc("A"), doc("B"), doc(" C\\t")], '[{"pais": "A", "precio_big_mac_usd": 5.125}, '
                   '{"pais": "C", "precio_big_mac_usd": 1}]', ["A", " C ", "Z"])
    run_ts = datetime(2026, 5, 1, 12, 0, 0, tzinfo=timezone.utc)
    result = refresh.full_refresh(good, ws, run_ts)
    table = ws.table(WAREHOUSE_TABLE)
    first = sorted((r.pais, r.precio_big_mac_usd, r.ultima_actualizacion) for r in spark.table(table).collect())
    assert first == [("A", 5.125, "2026-05-01 12:00:00"), ("C", 1.0, "2026-05-01 12:00:00")]
    assert result.funnel.as_rows() == [("costs", 3), ("prices", 2), ("aging", 3), ("costs_prices", 2),
                                       ("integrated", 2)]
    location = current_location(spark, table)

    repeated = sources(spark, [doc("A"), doc("A")], '[{"pais": "A", "precio_big_mac_usd": 5}]', ["A"])
    with pytest.raises(LoadRejected, match="repeated pais"):
        refresh.full_refresh(repeated, ws, run_ts)
    nothing = sources(spark, [doc("Q")], '[{"pais": "A", "precio_big_mac_usd": 5}]', ["A"])
    with pytest.raises(LoadRejected, match="no country"):
        refresh.full_refresh(nothing, ws, run_ts)
    assert current_location(spark, table) == location
    assert sorted((r.pais, r.precio_big_mac_usd, r.ultima_actualizacion) for r in spark.table(table).collect()) == first

    again = refresh.full_refresh(good, ws, run_ts)
    assert sorted(tuple(r) for r in spark.read.parquet(again.warehouse.path).collect()) == sorted(
        tuple(r) for r in spark.read.parquet(result.warehouse.path).collect())


def test_bad_sheet_key_rejects_the_refresh(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir, "viatico_test_sheet")
    src = sources(spark, [doc("A")], '[{"pais": "A"}]', ["A", "B"])
    src.aging_cells = src.aging_cells.withColumn("id_pais", F.lit("1"))
    with pytest.raises(LoadRejected, match="id_pais"):
        refresh.full_refresh(src, ws)


def test_replace_table_switches_location(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir, "viatico_test_switch")
    a = replace_table(spark.range(3), ws, "t")
    b = replace_table(spark.range(5), ws, "t")
    assert a.path != b.path and spark.table(ws.table("t")).count() == 5


def test_json_records_round_trip_exactly(spark, scratch_dir):
    values = [("Perú ñ 𝄞", 0.1 + 0.2, 1e-300, None), ("Zürich", 5.004999999999999, -0.0, 2.5)]
    df = spark.createDataFrame(
        [(p, None, "", "c", a, b) + (c,) * 13 + ("2026-01-01 00:00:00",) for p, a, b, c in values],
        WAREHOUSE_SCHEMA)
    path = write_records(df, f"{scratch_dir}/export")
    text = spark.read.text(path).collect()[0].value
    assert '"continente":null' in text
    back = read_records(spark, path, WAREHOUSE_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
