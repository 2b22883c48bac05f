"""Countries merged over all sources, grouped by what they cost, and their missing costs estimated."""

import statistics
from collections import defaultdict

import numpy as np

from tests import brute
from tests.test_price_history import COSTS, dated_costs, dated_prices
from viatico import jobs
from viatico.functions.text import fold_text
from viatico.plans import estimates, segments

COLUMNS = ["pais", "continente", "region", "capital", "poblacion", "tasa_de_envejecimiento", *COSTS, "precio_big_mac_usd"]
POPULATION = {"costo_bajo_hospedaje": 0, "costo_promedio_comida": 0, "costo_bajo_transporte": 0, "costo_promedio_entretenimiento": 0}


def population_rows(data_dir):
    for r in brute.table(data_dir, "population_rows").to_dict("records"):
        yield {"_id": r["_id"], "pais": (brute._cell(r["pais"]) or "").strip(), "continente": brute._cell(r["continente"]),
               "poblacion": brute._decimal(r["poblacion"]), **{c: brute._integer(r[c]) for c in POPULATION}}


def test_one_record_per_country_of_any_source(spark, data_dir):
    records = [("costs", r, place) for _, place, r in dated_costs(data_dir)]
    records.sort(key=lambda x: x[2], reverse=True)
    priced = sorted(dated_prices(data_dir), key=lambda x: x[1], reverse=True)
    records += [("prices", {"pais": pais, "precio_big_mac_usd": price}, None) for pais, _, price in priced]
    records += [("aging", {**r, "pais": (r["nombre_pais"] or "").strip()}, None)
                for r in sorted(brute.aging_rows(data_dir), key=lambda r: r["id_pais"] or 0)]
    records += [("population", r, None) for r in sorted(population_rows(data_dir), key=lambda r: r["_id"].encode())]
    if len(set(r["id_pais"] for r in brute.aging_rows(data_dir))) < len(brute.aging_rows(data_dir)):
        records = [r for r in records if r[0] != "aging"]  # a sheet with repeated keys is not loaded
    if len(set(r["_id"] for r in population_rows(data_dir))) < len(list(population_rows(data_dir))):
        records = [r for r in records if r[0] != "population"]
    merged, sources = defaultdict(dict), defaultdict(set)
    for source, record, _ in records:
        if record["pais"]:
            folded = fold_text(record["pais"])
            sources[folded].add(source)
            for c in COLUMNS:
                if record.get(c) not in (None, ""):
                    merged[folded].setdefault(c, record[c])
    expected = {tuple(row.get(c) for c in COLUMNS) + (tuple(sorted(sources[name])),) for name, row in merged.items()}
    rows = jobs.country_master(spark, data_dir).collect()
    assert len(rows) == len(expected) and {tuple(r[:-1]) + (tuple(r.sources),) for r in rows} == expected


def test_levels_are_a_settled_grouping(spark, data_dir):
    warehouse = {r.pais: r for r in jobs.warehouse_latest_revision(spark, data_dir).collect()}
    rows = jobs.destination_segments(spark, data_dir).collect()
    costs = {p: [r[c] for c in segments.AVERAGES] for p, r in warehouse.items()}
    assert {r.pais for r in rows} == {p for p, c in costs.items() if all(x is not None and x > 0 for x in c)}
    if not rows:
        return
    points, level = np.log([costs[r.pais] for r in rows]), np.array([r.level for r in rows])
    centres = np.array([points[level == i].mean(axis=0) for i in (1, 2, 3)])
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest != level).mean() <= 0.01
    means = [statistics.mean(r.costo_diario_promedio_usd for r in rows if r.level == i) for i in (1, 2, 3)]
    assert means == sorted(means)


def test_levels_of_few_countries(spark):
    schema = "pais string, " + ", ".join(f"{c} double" for c in segments.AVERAGES)

    def levels(*rows):
        found = segments.spending_levels(spark.createDataFrame([(name, *[x] * 4) for name, x in rows], schema))
        return {r.pais: r.level for r in found.collect()}

    assert levels() == {} and levels(("a", 1.0), ("b", 1.0), ("c", 0.0), ("d", None)) == {"a": 1, "b": 1}
    assert levels(("a", 9.0), ("b", 1.0), ("c", 9.0)) == {"a": 2, "b": 1, "c": 2}
    assert levels(("a", 9.0), ("b", 1.0), ("c", 90.0), ("d", 91.0)) == {"a": 2, "b": 1, "c": 3, "d": 3}


def test_estimates_are_close_and_in_order(spark, data_dir):
    warehouse = {r.pais: r.asDict() for r in jobs.warehouse_latest_revision(spark, data_dir).collect()}
    rows = {(r.pais, r.field): r.estimate for r in jobs.estimate_missing_costs(spark, data_dir).collect()}
    assert set(rows) == {(p, c) for p, r in warehouse.items() for c in COSTS if r[c] is None}
    assert all(x >= 0 for x in rows.values())
    for pais, r in warehouse.items():
        for category in brute.CATS:
            fields = [f"costo_{tier}_{category}" for tier, _ in brute.TIERS]
            known = [r[c] for c in fields if r[c] is not None]
            if known == sorted(known) and all(x >= 0 for x in known):
                all_three = [rows.get((pais, c), r[c]) for c in fields]
                assert all_three == sorted(all_three)
    errors = [abs(rows[r["pais"], c] - r[c]) / r[c] for r in population_rows(data_dir) for c in POPULATION
              if r[c] and r[c] > 0 and (r["pais"], c) in rows]
    assert len(errors) < 100 or statistics.median(errors) <= 0.3


def test_estimates_without_much_to_learn_from(spark):
    names = ["pais", *COSTS]
    rows = [("a", 10.0, None, 8.0, 0.0) + (None,) * 8, ("b", None, 0.0, None, None) + (None,) * 8]
    found = {(r.pais, r.field): r.estimate for r in estimates.missing_costs(
        spark.createDataFrame(rows, ", ".join(f"`{n}` {'string' if n == 'pais' else 'double'}" for n in names))).collect()}
    assert found["b", COSTS[0]] == 0 and found["b", COSTS[2]] > 0 and found["b", COSTS[3]] == 0
    assert found["a", COSTS[4]] is None and len(found) == 9 + 11
    assert estimates.missing_costs(spark.createDataFrame([], ", ".join(
        f"`{n}` {'string' if n == 'pais' else 'double'}" for n in names))).count() == 0
