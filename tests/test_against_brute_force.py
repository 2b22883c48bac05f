"""The Spark jobs against plain-Python versions over the same tables."""

import math

import pytest

from tests import brute
from viatico import jobs

COST_OUT = ["doc_line_id", "pais", "continente", "region", "capital", "poblacion",
            *[f"costo_{t}_{c}" for c in brute.CATS for t, _ in brute.TIERS]]


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def brute_rows(dicts, cols):
    return sorted((tuple(d[c] for c in cols) for d in dicts), key=repr)


def test_extract_costs(spark, data_dir):
    expected = [d for d in brute.cost_lines(data_dir) if d["reason"] is None]
    assert rows(jobs.extract_costs(spark, data_dir), COST_OUT) == brute_rows(expected, COST_OUT)


def test_quarantine_reasons(spark, data_dir):
    cols = ["doc_line_id", "collection", "file_name", "reason"]
    expected = [d for d in brute.cost_lines(data_dir) if d["reason"] is not None]
    got = jobs.quarantine_documents(spark, data_dir)
    assert got.columns == cols
    assert rows(got, cols) == brute_rows(expected, cols)


def test_accepted_plus_rejected_is_every_line(spark, data_dir):
    total = spark.read.parquet(f"{data_dir}/cost_docs.parquet").count()
    assert jobs.extract_costs(spark, data_dir).count() + jobs.quarantine_documents(spark, data_dir).count() == total


def test_load_price_collection(spark, data_dir):
    cols = ["file_id", "position", "status"]
    assert rows(jobs.load_price_collection(spark, data_dir), cols) == brute_rows(brute.price_documents(data_dir), cols)


def test_json_envelope_scan(spark, data_dir):
    expected = [{"file_id": d["file_id"], "position": d["position"],
                 "fields": len(d["doc"]) if isinstance(d["doc"], dict) else None}
                for d in brute.price_documents(data_dir)]
    cols = ["file_id", "position", "fields"]
    assert rows(jobs.json_envelope_scan(spark, data_dir), cols) == brute_rows(expected, cols)


def test_extract_prices_and_rejects(spark, data_dir):
    prices = brute.price_rows(data_dir)
    cols = ["file_id", "position", "pais", "precio_big_mac_usd"]
    assert rows(jobs.extract_prices(spark, data_dir), cols) == brute_rows([p for p in prices if not p["reason"]], cols)
    cols = ["file_id", "position", "reason"]
    assert rows(jobs.price_doc_rejects(spark, data_dir), cols) == brute_rows([p for p in prices if p["reason"]], cols)


def test_stage_aging_sheet(spark, data_dir):
    expected = brute.aging_rows(data_dir)
    cols = list(expected[0])
    ids = [d["id_pais"] for d in expected]
    got = jobs.stage_aging_sheet(spark, data_dir)
    if None in ids or len(set(ids)) != len(ids):
        assert got.count() == 0
    else:
        assert rows(got, cols) == brute_rows(expected, cols)


def test_integrate(spark, data_dir):
    expected = brute.integrated(data_dir)
    got = jobs.integrate(spark, data_dir)
    assert rows(got) == brute_rows(expected, got.columns)


def test_join_funnel_counts(spark, data_dir):
    funnel = {r.stage: r.rows for r in jobs.join_funnel(spark, data_dir).collect()}
    costs = [d for d in brute.cost_lines(data_dir) if d["reason"] is None]
    prices = [p for p in brute.price_rows(data_dir) if not p["reason"]]
    assert funnel["costs"] == len(costs)
    assert funnel["prices"] == len(prices)
    assert funnel["integrated"] == len(brute.integrated(data_dir))
    pairs = sum(1 for c in costs for p in prices if c["pais"] == p["pais"])
    assert funnel["costs_prices"] == pairs == jobs.join_costs_prices(spark, data_dir).count()


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float):
        return math.isclose(a, b, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("k", [15])
def test_price_vs_lodging_ranking(spark, data_dir, k):
    wh = [r for r in brute.integrated(data_dir)
          if r["precio_big_mac_usd"] is not None and r["costo_promedio_hospedaje"] is not None]
    wh.sort(key=lambda r: (-brute.r2(r["precio_big_mac_usd"]), r["pais"].encode("utf-8")))
    expected = [(r["pais"], brute.r2(r["precio_big_mac_usd"]), brute.r2(brute.total(r, "promedio")))
                for r in wh[:k]]
    got = [(r.pais, r.precio_big_mac_usd, r.costo_diario_promedio_usd)
           for r in jobs.price_vs_lodging(spark, data_dir).collect()]
    assert got == expected


def test_cheapest_destinations_brief_nulls_first(spark, data_dir):
    wh = [r for r in brute.integrated(data_dir)
          if r["costo_bajo_hospedaje"] is not None and r["tasa_de_envejecimiento"] is not None]
    def rank(r):
        low = brute.total(r, "bajo")
        return (low is not None, brute.r2(low) if low is not None else 0.0, r["pais"].encode("utf-8"))

    wh.sort(key=rank)
    expected = [(r["pais"], brute.r2(brute.total(r, "bajo"))) for r in wh[:12]]
    got = [(r.pais, r.costo_diario_minimo_usd) for r in jobs.cheapest_destinations_brief(spark, data_dir).collect()]
    assert got == expected


def test_name_variant_matches(spark, data_dir):
    from viatico.functions.text import fold_text
    costs = {d["pais"] for d in brute.cost_lines(data_dir) if d["reason"] is None and d["pais"]}
    others = {
        "prices": {p["pais"] for p in brute.price_rows(data_dir) if p["reason"] is None},
        "aging": {a["nombre_pais"].strip() for a in brute.aging_rows(data_dir)
                  if a["nombre_pais"] is not None and a["nombre_pais"].strip()},
    }
    by_fold = {}
    for src, names in others.items():
        for b in names:
            by_fold.setdefault(fold_text(b), []).append((src, b))
    expected = sorted((src, a, b) for a in costs for src, b in by_fold.get(fold_text(a), []) if a != b)
    got = sorted(tuple(r) for r in jobs.name_variant_matches(spark, data_dir).collect())
    assert got == expected and expected


def test_fold_handles_composed_and_decomposed_forms(spark):
    df = spark.createDataFrame([("Perú",), ("Perú",), ("ÅNGSTRÖM",), (None,)], "s string")
    from viatico.functions.text import fold_name
    assert [r.f for r in df.select(fold_name("s").alias("f")).collect()] == ["peru", "peru", "angstrom", None]
