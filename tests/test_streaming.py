"""Streams resume from their checkpoint without losing or repeating input."""

from datetime import date, datetime

from viatico.session import Workspace
from viatico.streaming import arrivals, latest

COSTS = "costos_diarios_estimados_en_dólares"
SCHEMA = ("doc_line_id bigint, collection string, file_name string, line_no int, arrived_at timestamp, "
          "body string")


def land(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def line(i, country, when, lodging=1.0, collection="asia"):
    body = f'{{"pais": "{country}", "{COSTS}": {{"hospedaje": {{"precio_bajo_usd": {lodging}}}}}}}'
    return (i, collection, f"{collection}/export_20260101T0000_a.jsonl", i, when, body)


def test_arrivals_counted_once_across_restart(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir, "viatico_test_arrivals")
    path = f"{scratch_dir}/landing"
    land(spark, path, [line(1, "A", datetime(2026, 1, 1, 5)), line(2, "B", datetime(2026, 1, 1, 23, 59)),
                       line(3, "B", datetime(2026, 1, 2, 0, 0), collection="europa")])
    schema = spark.read.parquet(path).schema
    run(arrivals.start(spark, path, schema, ws))
    # a late line lands weeks after the others, plus one that repeats an earlier text
    land(spark, path, [line(4, "A", datetime(2026, 1, 1, 6)), line(5, "C", datetime(2026, 2, 20))])
    run(arrivals.start(spark, path, schema, ws))
    run(arrivals.start(spark, path, schema, ws))
    got = sorted(tuple(r) for r in arrivals.current(spark, ws).collect())
    assert got == [("asia", date(2026, 1, 1), 3), ("asia", date(2026, 2, 20), 1), ("europa", date(2026, 1, 2), 1)]


def test_latest_document_per_country(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir, "viatico_test_latest")
    path = f"{scratch_dir}/landing"
    land(spark, path, [line(1, "A", datetime(2026, 3, 1), 1.0), line(2, "A", datetime(2026, 3, 5), 2.0),
                       line(3, " ", datetime(2026, 3, 9), 9.0), line(4, "B", datetime(2026, 3, 2), 4.0)])
    schema = spark.read.parquet(path).schema
    run(latest.start(spark, path, schema, ws, max_files_per_trigger=1))
    # an older revision of A arrives late and must not win; B gets a tie broken by the larger id
    land(spark, path, [line(5, "A", datetime(2026, 3, 3), 3.0), line(6, "B", datetime(2026, 3, 2), 6.0),
                       (7, "asia", "asia/x.jsonl", 7, datetime(2026, 3, 9), '{"pais": ')])
    run(latest.start(spark, path, schema, ws, max_files_per_trigger=1))
    got = sorted((r.pais, r.doc_line_id, r.costo_bajo_hospedaje) for r in latest.current(spark, ws).collect())
    assert got == [("A", 2, 2.0), ("B", 6, 6.0)]
    batch = latest.newest_per_country(latest.accepted_documents(spark.read.parquet(path)))
    assert sorted((r.pais, r.doc_line_id) for r in batch.collect()) == [("A", 2), ("B", 6)]


def test_refresh_on_arrival_keeps_last_good_table(spark, scratch_dir):
    from viatico.plans.schemas import WAREHOUSE_TABLE
    from viatico.streaming import refresh as stream_refresh

    ws = Workspace(spark, scratch_dir, "viatico_test_stream_refresh")
    cost_path, price_path = f"{scratch_dir}/costs", f"{scratch_dir}/prices"
    price_schema = "file_id bigint, file_name string, arrived_at timestamp, body string"
    aging = spark.createDataFrame([("1", "A", "", "", "", "", "3.5"), ("2", "B", "", "", "", "", "4.5")],
                                  "id_pais string, nombre_pais string, capital string, continente string, "
                                  "region string, poblacion string, tasa_de_envejecimiento string")
    land(spark, cost_path, [line(1, "A", datetime(2026, 1, 1)), line(2, "B", datetime(2026, 1, 2))])
    spark.createDataFrame([(1, "big_mac/1.json", datetime(2026, 1, 1), '[{"pais": "A", "precio_big_mac_usd": 2}]')],
                          price_schema).write.mode("append").parquet(price_path)
    cost_schema, p_schema = spark.read.parquet(cost_path).schema, spark.read.parquet(price_path).schema

    def go():
        run(stream_refresh.start(spark, cost_path, price_path, cost_schema, p_schema, aging, ws))

    go()
    table = ws.table(WAREHOUSE_TABLE)
    assert sorted(r.pais for r in spark.table(table).collect()) == ["A"]
    spark.createDataFrame([(2, "big_mac/2.json", datetime(2026, 1, 3), '{"paises": [{"pais": "B"}]}')],
                          price_schema).write.mode("append").parquet(price_path)
    go()
    assert sorted(r.pais for r in spark.table(table).collect()) == ["A", "B"]
    # a second document for A makes the key repeat: the refresh is refused, the table stays
    land(spark, cost_path, [line(3, "A", datetime(2026, 1, 4))])
    go()
    assert sorted(r.pais for r in spark.table(table).collect()) == ["A", "B"]
    go()
    assert spark.table(table).count() == 2


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    from viatico.streaming import refresh as stream_refresh

    ws = Workspace(spark, scratch_dir, "viatico_test_replay")
    prices = spark.createDataFrame([(1, "p.json", datetime(2026, 1, 1), '[{"pais": "A"}, {"pais": "A"}]')],
                                   "file_id bigint, file_name string, arrived_at timestamp, body string")

    def batch(*ids):
        lines = spark.createDataFrame([line(i, "A", datetime(2026, 1, i)) for i in ids], SCHEMA)
        return stream_refresh.as_arrivals(lines, prices.limit(1 if 1 in ids else 0))

    for batch_id, ids in [(0, (1,)), (0, (1, 2)), (1, (3,)), (1, (3,))]:
        stream_refresh.receive(batch(*ids), ws, batch_id)
    accepted, loaded = stream_refresh.received_inputs(spark, ws)
    assert sorted(r.doc_line_id for r in accepted.collect()) == [1, 2, 3]
    assert sorted((r.file_id, r.position) for r in loaded.collect()) == [(1, 0), (1, 1)]


def test_only_touched_countries_are_joined_again(spark, scratch_dir):
    from viatico.plans.schemas import WAREHOUSE_TABLE
    from viatico.streaming import refresh as stream_refresh

    ws = Workspace(spark, scratch_dir, "viatico_test_touched")
    names = [f"P{i}" for i in range(12)]
    buckets = {r.pais: r.b for r in spark.createDataFrame([(n,) for n in names], "pais string").select(
        "pais", stream_refresh.bucket_of("pais").alias("b")).collect()}
    a, b, c = next((x, y, z) for x in names for y in names for z in names if len({buckets[x], buckets[y], buckets[z]}) == 3)
    aging = spark.createDataFrame([(str(i), n, "", "", "", "", "3.5") for i, n in enumerate((a, b, c))],
                                  "id_pais string, nombre_pais string, capital string, continente string, "
                                  "region string, poblacion string, tasa_de_envejecimiento string")
    prices = "file_id bigint, file_name string, arrived_at timestamp, body string"
    no_lines, no_files = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], prices)

    def batch(number, lines=None, files=None):
        arrivals = stream_refresh.as_arrivals(spark.createDataFrame(lines, SCHEMA) if lines else no_lines,
                                              spark.createDataFrame(files, prices) if files else no_files)
        stream_refresh.receive(arrivals, ws, number)
        stream_refresh.republish(spark, ws, aging, number, datetime(2026, 5, 1 + number))
        files = {r.bucket: r.rows for r in stream_refresh.current_buckets(spark, ws)[1]}
        rows = {r.pais: (r.costo_bajo_hospedaje, r.precio_big_mac_usd, r.ultima_actualizacion)
                for r in spark.table(ws.table(WAREHOUSE_TABLE)).collect()}
        return files, rows

    day = datetime(2026, 1, 1)
    doc = lambda name, price, number: f'{{"pais": "{name}", "precio_big_mac_usd": {price}, "_id": {number}}}'
    first, rows = batch(0, [line(1, a, day, 1.0), line(2, b, day, 2.0)], [(5, "x.json", day, f"[{doc(a, 5, 1)}, {doc(b, 6, 2)}]")])
    assert rows == {a: (1.0, 5.0, "2026-05-01 00:00:00"), b: (2.0, 6.0, "2026-05-01 00:00:00")}
    second, rows = batch(1, [line(3, c, day, 3.0)], [(6, "y.json", day, doc(c, 7, 3))])
    assert rows == {a: (1.0, 5.0, "2026-05-02 00:00:00"), b: (2.0, 6.0, "2026-05-02 00:00:00"), c: (3.0, 7.0, "2026-05-02 00:00:00")}
    assert {bucket for bucket in first if first[bucket] != second[bucket]} == {buckets[c]}
    # An earlier file arrives late and holds the _id of b's price document, which then no longer counts.
    third, rows = batch(2, files=[(1, "w.json", day, f'[{{"_id": 2, "pais": " "}}]')])
    assert set(rows) == {a, c}
    assert third[buckets[a]] == second[buckets[a]] and third[buckets[c]] == second[buckets[c]]
    # The same batch again, after a failure.
    again, same = batch(2, files=[(1, "w.json", day, f'[{{"_id": 2, "pais": " "}}]')])
    assert same == rows and again[buckets[a]] == second[buckets[a]]
