"""Current prices and the warehouse's past states against plain-Python versions over the same tables."""

import datetime as dt
from collections import Counter, defaultdict

from tests import brute
from viatico import jobs
from viatico.plans import history
from viatico.session import Workspace

COSTS = [f"costo_{tier}_{cat}" for cat in brute.CATS for tier, _ in brute.TIERS]


def dated_prices(data_dir):
    """(pais, place in the order, price) of every usable price document."""
    arrived = {r.file_id: r.arrived_at for r in brute.table(data_dir, "bigmac_files").itertuples()}
    for p in brute.price_rows(data_dir):
        if p["reason"] is None:
            yield p["pais"], (arrived[p["file_id"]], 0, p["file_id"], p["position"]), p["precio_big_mac_usd"]
    for r in brute.table(data_dir, "price_resends").itertuples():
        for position, doc in enumerate(brute.envelope(r.body)[1]):
            country = brute.first_present(doc, ["país", "pais"], "") if isinstance(doc, dict) else ""
            if isinstance(country, str) and country.strip():
                price = doc.get("precio_big_mac_usd")
                number = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None
                yield country.strip(), (r.arrived_at, 1, r.file_id, position), number


def dated_costs(data_dir):
    for revised, table in enumerate(["cost_docs", "cost_revisions"]):
        for r in brute.cost_lines(data_dir, table):
            if r["reason"] is None and r["pais"]:
                yield r["pais"], (r["arrived_at"], revised, r["doc_line_id"]), r


def test_newest_price_of_each_country(spark, data_dir):
    newest = {}
    for pais, place, price in dated_prices(data_dir):
        newest[pais] = max(newest.get(pais, ((),)), (place, price), key=lambda x: x[0])
    expected = Counter((pais, price, ["bigmac_files", "price_resends"][place[1]], place[2], place[3])
                       for pais, (place, price) in newest.items())
    assert expected and Counter(map(tuple, jobs.apply_price_corrections(spark, data_dir).collect())) == expected


def test_every_state_of_the_warehouse(spark, data_dir):
    rates = defaultdict(list)
    for a in brute.aging_rows(data_dir):
        if a["nombre_pais"] and a["nombre_pais"].strip():
            rates[a["nombre_pais"].strip()].append(a["tasa_de_envejecimiento"])
    events = defaultdict(list)
    for kind, found in enumerate([dated_costs(data_dir), dated_prices(data_dir)]):
        for pais, place, value in found:
            events[pais].append((place[0], kind, place, value))
    expected = []
    for pais, found in events.items():
        if len(rates[pais]) != 1:
            continue
        last, periods = {}, []
        for moment in sorted({e[0] for e in found}):
            for _, kind, place, value in sorted((e for e in found if e[0] == moment), key=lambda e: e[1:3]):
                last[kind] = value
            if len(last) == 2:
                state = (*[last[0][c] for c in ("continente", "region", "capital", "poblacion")], rates[pais][0],
                         *[last[0][c] for c in COSTS], last[1])
                if not periods or periods[-1][1] != state:
                    periods.append((moment, state))
        ends = [start for start, _ in periods[1:]] + [None]
        expected += [(pais, start.timestamp(), end and end.timestamp(), *state) for (start, state), end in zip(periods, ends)]
    got = [(r.pais, r.valid_from.timestamp(), r.valid_to and r.valid_to.timestamp(), *r[3:])
           for r in jobs.warehouse_history(spark, data_dir).collect()]
    assert expected and Counter(got) == Counter(expected)


def test_a_country_in_many_ranges_has_the_same_states(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir, "viatico_test_states")
    at = [dt.datetime(2026, 1, 1) + dt.timedelta(hours=h) for h in range(60)]
    arrived = spark.createDataFrame(
        [("A", t, None if h % 3 == 1 else (float(h // 7),), (float(h // 20),) if h % 5 == 3 else None) for h, t in enumerate(at)]
        + [("B", at[0], (1.0,), None), ("C", at[0], (1.0,), (None,)), ("C", at[9], None, (None,))],
        "pais string, arrived_at timestamp, cost struct<a: double>, price struct<b: double>")
    few, many = (history.periods(history.states(arrived, ws, f"run{n}", n)) for n in (1, 12))
    assert many.where("pais = 'A'").select("_range").distinct().count() > 3
    rows = [tuple(r) for r in few.drop("_range").orderBy("pais", "valid_from").collect()]
    assert rows == [tuple(r) for r in many.select(few.drop("_range").columns).orderBy("pais", "valid_from").collect()]
    assert [r[0] for r in rows].count("C") == 1 and all(a[-1] == b[1] for a, b in zip(rows, rows[1:]) if a[0] == b[0])
