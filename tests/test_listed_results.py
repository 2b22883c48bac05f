"""Audits, reports and reconciliations against plain-Python versions over the same tables."""

import json
import math
from collections import Counter, defaultdict
from functools import lru_cache

import pytest

from tests import brute
from viatico import jobs

SHARED = ["poblacion", "costo_bajo_hospedaje", "costo_promedio_comida", "costo_bajo_transporte",
          "costo_promedio_entretenimiento"]


@lru_cache
def lines(data_dir):
    return brute.cost_lines(data_dir)


@lru_cache
def warehouse(data_dir):
    rows = brute.integrated(data_dir)
    return rows if len({r["pais"] for r in rows}) == len(rows) else []


def all_lines(data_dir):
    """Cost lines of both tables, with their table; None where a folder has no revisions."""
    try:
        revised = brute.cost_lines(data_dir, "cost_revisions")
    except FileNotFoundError:
        pytest.skip("no revisions here")
    return [("cost_docs", r) for r in lines(data_dir)] + [("cost_revisions", r) for r in revised]


def newest(data_dir):
    best = {}
    for source, r in all_lines(data_dir):
        if r["reason"] is None and r["pais"]:
            place = (r["arrived_at"], source == "cost_revisions", r["doc_line_id"])
            if r["pais"] not in best or place > best[r["pais"]][0]:
                best[r["pais"]] = place, source, r
    return {pais: (source, r) for pais, (_, source, r) in best.items()}


def got(df):
    return Counter(tuple(r) for r in df.collect())


def mean(values):
    values = [v for v in values if v is not None]
    return math.fsum(values) / len(values) if values else None


def close(a, b, tolerance=0.0100001):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tolerance
    return a == b


def test_continent_summaries(spark, data_dir):
    groups = defaultdict(list)
    for r in warehouse(data_dir):
        if r["continente"] is not None:
            groups[r["continente"]].append(r)
    expected = {c: (len(rs), mean(r["tasa_de_envejecimiento"] for r in rs), mean(r["precio_big_mac_usd"] for r in rs),
                    mean(brute.total(r, "promedio") for r in rs), mean(brute.total(r, "bajo") for r in rs))
                for c, rs in groups.items()}
    for job in (jobs.continent_summary, jobs.continent_summary_brief):
        rows = [tuple(r) for r in job(spark, data_dir).collect()]
        assert {r[0] for r in rows} == set(expected) and len(rows) == len(expected)
        # A rounded mean may differ from the exact one by half a cent.
        assert all(close(a, b, 0.0050001) for r in rows for a, b in zip(r[1:], expected[r[0]]))
        days = [(r[4] is None, -(r[4] or 0), r[0].encode()) for r in rows]
        assert days == sorted(days)


def ranked(rows, key, k):
    return sorted(rows, key=lambda r: (key(r), r["pais"].encode()))[:k]


def test_ranked_reports(spark, data_dir):
    w, r2 = warehouse(data_dir), brute.r2
    old = [r for r in w if r["tasa_de_envejecimiento"] is not None]
    age = lambda r: -r["tasa_de_envejecimiento"]
    assert [tuple(r) for r in jobs.aging_vs_entertainment(spark, data_dir).collect()] == [
        (r["pais"], r["continente"], r2(r["tasa_de_envejecimiento"]), r2(r["costo_promedio_entretenimiento"]),
         r2(r["costo_bajo_entretenimiento"]), r2(None if r["poblacion"] is None else r["poblacion"] / 1e6))
        for r in ranked(old, age, 15)]
    assert [tuple(r) for r in jobs.aging_vs_entertainment_brief(spark, data_dir).collect()] == [
        (r["pais"], r["continente"], r["region"], r2(r["tasa_de_envejecimiento"]),
         *(r2(r[f"costo_{t}_entretenimiento"]) for t in ("bajo", "promedio", "alto"))) for r in ranked(old, age, 12)]
    priced = [r for r in w if r["precio_big_mac_usd"] is not None and r["costo_promedio_hospedaje"] is not None]
    brief = [(r["pais"], r["continente"], r2(r["precio_big_mac_usd"]), r2(r["costo_promedio_hospedaje"]),
              r2(r["costo_promedio_comida"]), r2(brute.total(r, "promedio")))
             for r in ranked(priced, lambda r: -r["precio_big_mac_usd"], 12)]
    assert [tuple(r) for r in jobs.price_vs_lodging_brief(spark, data_dir).collect()] == brief
    complete = [r for r in w if brute.total(r, "bajo") is not None]
    assert [tuple(r) for r in jobs.cheapest_destinations(spark, data_dir).collect()] == [
        (r["pais"], r["continente"], r["region"], r2(brute.total(r, "bajo")), r2(brute.total(r, "promedio")),
         r2(r["tasa_de_envejecimiento"]), r2(r["precio_big_mac_usd"]))
        for r in ranked(complete, lambda r: r2(brute.total(r, "bajo")), 15)]

    combined = defaultdict(dict)
    for r in jobs.publish_reports(spark, data_dir).collect():
        assert r.measure not in combined[r.report, r.position, r.name]
        combined[r.report, r.position, r.name][r.measure] = r.value
    measures = ("big_mac_usd", "hospedaje_prom_usd", "comida_prom_usd", "costo_diario_total_usd")
    assert {k: v for k, v in combined.items() if k[0] == "price_vs_lodging_brief"} == {
        ("price_vs_lodging_brief", i + 1, r[0]): dict(zip(measures, r[2:])) for i, r in enumerate(brief)}
    for report in ("aging_vs_entertainment_brief", "cheapest_destinations_brief", "continent_summary_brief"):
        names = [name for _, name in sorted((p, name) for rep, p, name in combined if rep == report)]
        assert names == [r[0] for r in getattr(jobs, report)(spark, data_dir).collect()]


def pearson(pairs):
    if len(pairs) < 2 or any(len(set(side)) == 1 for side in zip(*pairs)):
        return None
    mx, my = (mean(side) for side in zip(*pairs))
    return (math.fsum((x - mx) * (y - my) for x, y in pairs)
            / math.sqrt(math.fsum((x - mx) ** 2 for x, _ in pairs) * math.fsum((y - my) ** 2 for _, y in pairs)))


def test_cost_relationships(spark, data_dir):
    questions = {"price_lodging": lambda r: (r["precio_big_mac_usd"], r["costo_promedio_hospedaje"]),
                 "aging_entertainment": lambda r: (r["tasa_de_envejecimiento"], r["costo_promedio_entretenimiento"]),
                 "aging_low_cost": lambda r: (r["tasa_de_envejecimiento"], brute.total(r, "bajo"))}
    expected = defaultdict(list)
    for r in warehouse(data_dir):
        for q, pair in questions.items():
            for c in {r["continente"], None}:
                expected[q, c] += [pair(r)] if None not in pair(r) else []
    rows = jobs.cost_relationships(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        pairs = expected[r.question, r.continente]
        assert r.countries == len(pairs) and close(r.correlation, pearson(pairs), 1e-9)


def test_load_ledger(spark, data_dir):
    last = newest(data_dir)
    records = []
    for source, r in all_lines(data_dir):
        state = "rejected" if r["reason"] else "blank" if not r["pais"] else None
        if state is None and (last[r["pais"]][0], last[r["pais"]][1]["doc_line_id"]) != (source, r["doc_line_id"]):
            state = "superseded"
        records.append((source, r["doc_line_id"], None, state, r["reason"], r.get("pais")))
    for p in brute.price_documents(data_dir):
        country = brute.first_present(p["doc"], ["país", "pais"], "") if isinstance(p["doc"], dict) else None
        reason = "repeated_id" if p["status"] == "rejected" else None if isinstance(country, str) else "bad_country"
        state = "rejected" if reason else None if country.strip() else "blank"
        records.append(("bigmac_files", p["file_id"], p["position"], state, reason, country.strip() if not reason else None))
    for f in brute.table(data_dir, "bigmac_files").itertuples():
        if brute.envelope(f.body)[0] == "unreadable":
            records.append(("bigmac_files", f.file_id, None, "rejected", "not_json", None))
    for a in brute.table(data_dir, "aging_rows").itertuples():
        name = (brute._cell(a.nombre_pais) or "").strip()
        records.append(("aging_rows", a.line_id, None, None if name else "blank", None, name))
    kinds = defaultdict(set)
    for source, _, _, state, _, pais in records:
        if state is None:
            kinds[pais].add("cost" if source.startswith("cost") else source)
    expected = Counter((source, i, position, state or ("integrated" if len(kinds[pais]) == 3 else "unmatched"), reason)
                       for source, i, position, state, reason, pais in records)
    assert got(jobs.load_ledger(spark, data_dir)) == expected


def test_sheet_vs_documents(spark, data_dir):
    last, expected = newest(data_dir), Counter()
    sheet = brute.table(data_dir, "population_rows").to_dict("records")
    ids = [r["_id"] for r in sheet]
    for r in sheet if len(set(ids)) == len(ids) and None not in ids else []:
        pais = (brute._cell(r["pais"]) or "").strip()
        for f in SHARED if pais in last else []:
            a = brute._decimal(r[f]) if f == "poblacion" else brute._integer(r[f])
            b = last[pais][1][f]
            if (a is None) != (b is None) or (a is not None and abs(a - b) > 0.5):
                expected[r["_id"], pais, f, None if a is None else float(a), b] += 1
    assert got(jobs.sheet_vs_documents(spark, data_dir)) == expected


def test_price_files_that_repeat_keys(spark, data_dir):
    expected, seen = Counter(), set()
    for source in ("bigmac_files", "price_resends"):
        try:
            files = brute.table(data_dir, source).sort_values("file_id")
        except FileNotFoundError:
            pytest.skip("no resends here")
        for f in files.itertuples():
            try:
                root = json.loads(f.body, parse_constant=brute._reject_constant)
            except (TypeError, ValueError):
                continue
            repeats = brute.load_strict(f.body)[1] == "repeated_key"
            docs = root if isinstance(root, list) else [] if not isinstance(root, dict) else next(
                (v for v in root.values() if isinstance(v, list)), [root])
            for i, d in enumerate(docs):
                status, pais, price = "loaded", None, None
                if isinstance(d, dict):
                    if "_id" in d:
                        key = json.dumps(d["_id"], sort_keys=True)
                        status = "rejected" if key in seen else "loaded"
                        seen.add(key)
                    country = brute.first_present(d, ["país", "pais"], "")
                    pais = country.strip() if isinstance(country, str) else None
                    price = d.get("precio_big_mac_usd")
                    price = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None
                if repeats:
                    expected[source, f.file_id, i, status, pais, price] += 1
            if repeats and not docs:
                expected[source, f.file_id, None, None, None, None] += 1
    assert got(jobs.price_file_repeated_keys(spark, data_dir)) == expected


def test_cost_line_audits(spark, data_dir):
    rows = lines(data_dir)
    accepted = [r for r in rows if r["reason"] is None]
    assert got(jobs.quarantine_summary(spark, data_dir)) == Counter(
        (*k, n) for k, n in Counter((r["collection"], r["reason"]) for r in rows if r["reason"]).items())
    by_country, by_body, by_file = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in rows:
        by_body[r["body"]].append(r)
        by_file[r["file_name"]].append(r)
        if r["reason"] is None and r["pais"]:
            by_country[r["pais"]].append(r["collection"])
    assert got(jobs.repeated_cost_countries(spark, data_dir)) == Counter(
        (pais, len(c), len(set(c))) for pais, c in by_country.items() if len(c) > 1)
    assert got(jobs.repeated_documents(spark, data_dir)) == Counter(
        (min(r["doc_line_id"] for r in rs), len(rs), len({r["collection"] for r in rs}))
        for rs in by_body.values() if len(rs) > 1)
    assert got(jobs.cost_file_audit(spark, data_dir).drop("first_arrival", "last_arrival")) == Counter(
        (name, min(r["collection"] for r in rs), len(rs), sum(r["reason"] is None for r in rs),
         sum(r["reason"] is not None for r in rs), sum(r.get("pais") == "" for r in rs)) for name, rs in by_file.items())
    names = {"africa": "África", "america": "América", "asia": "Asia", "europa": "Europa"}
    assert got(jobs.continent_mismatches(spark, data_dir)) == Counter(
        (r["doc_line_id"], r["collection"], r["continente"]) for r in accepted
        if r["continente"] != names.get(r["collection"]))
    estimates = {r.collection: r.countries_estimate for r in jobs.approx_distinct_countries(spark, data_dir).collect()}
    for c, n in estimates.items():
        exact = len({r["pais"] for r in accepted if r["collection"] == c and r["pais"]})
        assert abs(n - exact) <= max(2, 0.05 * exact)


def test_source_profiles(spark, data_dir):
    documents = brute.price_documents(data_dir)
    per_file = Counter(d["file_id"] for d in documents)
    expected = Counter()
    for f in brute.table(data_dir, "bigmac_files").itertuples():
        n = per_file[f.file_id]
        expected[f.file_id, brute.envelope(f.body)[0] or ("loaded" if n else "empty"), n] += 1
    assert got(jobs.manifest_ingest(spark, data_dir)) == expected

    objects = [(r, json.loads(r["body"])) for r in lines(data_dir)
               if r["reason"] not in ("not_json", "not_object", "repeated_key")]
    assert Counter((r.doc_line_id, r.collection, tuple(r.fields)) for r in jobs.collection_scan(spark, data_dir).collect()) == Counter(
        (r["doc_line_id"], r["collection"], tuple(k for k in doc if k != "_id")) for r, doc in objects)
    fields = Counter((r["collection"], k) for r, doc in objects for k in doc if k != "_id")
    fields += Counter(("big_mac", k) for d in documents if d["status"] == "loaded" and isinstance(d["doc"], dict)
                      for k in d["doc"] if k != "_id")
    assert got(jobs.field_profile(spark, data_dir)) == Counter((*k, n) for k, n in fields.items())

    counts = {r.dataset: r.rows for r in jobs.row_counts(spark, data_dir).collect()}
    assert counts["cost_docs"] == len(lines(data_dir))
    assert counts["asia"] == sum(r["collection"] == "asia" for r in lines(data_dir))
    assert counts["big_mac"] == sum(d["status"] == "loaded" for d in documents)


def test_country_key_audits(spark, data_dir):
    sides = (Counter(r["pais"] for r in lines(data_dir) if r["reason"] is None),
             Counter(p["pais"] for p in brute.price_rows(data_dir) if not p["reason"]),
             Counter(a["nombre_pais"].strip() for a in brute.aging_rows(data_dir) if a["nombre_pais"] is not None))
    names = set().union(*sides)
    assert got(jobs.key_violations(spark, data_dir)) == Counter(
        (n, math.prod(s[n] for s in sides)) for n in names if math.prod(s[n] for s in sides) > 1)
    assert got(jobs.unmatched_countries(spark, data_dir)) == Counter(
        (n, *(s[n] > 0 for s in sides)) for n in names if n and not all(s[n] for s in sides))
