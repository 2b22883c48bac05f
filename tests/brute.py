"""Plain-Python versions of the jobs, row by row, used to check the Spark plans.

They read the same Parquet tables with pandas and follow the rules one document at a
time; they are slow and only meant for small test data.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

COSTS = "costos_diarios_estimados_en_dólares"
CATS = ["hospedaje", "comida", "transporte", "entretenimiento"]
TIERS = [("bajo", "precio_bajo_usd"), ("promedio", "precio_promedio_usd"), ("alto", "precio_alto_usd")]
MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA",
           "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN"}
_ABSENT = object()


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def _reject_constant(name):
    raise ValueError(name)


def _dup_hook(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise KeyError("repeated")
    return dict(pairs)


def load_strict(text):
    """(value, None) or (None, reason) for not_json / not_object-agnostic / repeated_key."""
    try:
        json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None, "not_json"
    try:
        return json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_dup_hook), None
    except KeyError:
        return None, "repeated_key"


def first_present(d, keys, default=_ABSENT):
    for k in keys:
        if k in d:
            return d[k]
    return default


def cost_reason(body):
    try:
        json.loads(body, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return "not_json", None
    loose = json.loads(body)
    if not isinstance(loose, dict):
        return "not_object", None
    doc, reason = load_strict(body)
    if reason:
        return reason, None
    country = first_present(doc, ["país", "pais"], "")
    if not isinstance(country, str):
        return "bad_country", doc
    costs = doc.get(COSTS, _ABSENT)
    if costs is not _ABSENT and not isinstance(costs, dict):
        return "bad_costs", doc
    if costs is not _ABSENT and any(c in costs and not isinstance(costs[c], dict) for c in CATS):
        return "bad_category", doc
    return None, doc


def _num(v):
    if v is None or v is _ABSENT:
        return None
    return float(v)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def flatten_cost(doc):
    country = first_present(doc, ["país", "pais"], "")
    costs = doc.get(COSTS) or {}
    row = {
        "pais": country.strip(),
        "continente": _text(doc.get("continente", "")),
        "region": _text(first_present(doc, ["región", "region"], "")),
        "capital": _text(doc.get("capital", "")),
        "poblacion": _num(first_present(doc, ["población", "poblacion"], None)),
    }
    for cat in CATS:
        for tier, key in TIERS:
            row[f"costo_{tier}_{cat}"] = _num((costs.get(cat) or {}).get(key))
    return row


def cost_lines(data_dir, name="cost_docs"):
    """Every cost line with reason (None when accepted) and flattened fields when accepted."""
    out = []
    for r in table(data_dir, name).itertuples(index=False):
        reason, doc = cost_reason(r.body)
        row = {"doc_line_id": r.doc_line_id, "collection": r.collection, "file_name": r.file_name,
               "arrived_at": r.arrived_at, "reason": reason, "body": r.body}
        if reason is None:
            row.update(flatten_cost(doc))
        out.append(row)
    return out


def envelope(body):
    """(status, documents) of a price file."""
    if body is None:
        return "missing", []
    try:
        root = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return "unreadable", []
    if isinstance(root, list):
        return None, root
    if isinstance(root, dict):
        for v in root.values():
            if isinstance(v, list):
                return None, v
        return None, [root]
    return None, []


def price_documents(data_dir):
    """All documents the price files yield, with status loaded / rejected."""
    files = table(data_dir, "bigmac_files").sort_values("file_id")
    seen, out = set(), []
    for r in files.itertuples(index=False):
        _, docs = envelope(r.body)
        for pos, d in enumerate(docs):
            status = "loaded"
            if isinstance(d, dict) and "_id" in d:
                key = json.dumps(d["_id"], sort_keys=True)
                status = "rejected" if key in seen else "loaded"
                seen.add(key)
            out.append({"file_id": r.file_id, "position": pos, "doc": d, "status": status})
    return out


def price_rows(data_dir):
    out = []
    for p in price_documents(data_dir):
        if p["status"] != "loaded":
            continue
        d = p["doc"] if isinstance(p["doc"], dict) else {}
        country = first_present(d, ["país", "pais"], "")
        price = d.get("precio_big_mac_usd")
        num = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None
        if not isinstance(country, str):
            reason, pais = "bad_country", None
        else:
            pais = country.strip()
            reason = "blank_country" if pais == "" else None
        out.append({"file_id": p["file_id"], "position": p["position"], "pais": pais,
                    "precio_big_mac_usd": num, "reason": reason})
    return out


def _cell(v):
    return None if v is None or v in MISSING else v


def _decimal(v):
    v = _cell(v)
    if v is None or not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", v):
        return None
    return float(v)


def _integer(v):
    v = _cell(v)
    if v is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return None
    return int(v)


def aging_rows(data_dir):
    out = []
    for r in table(data_dir, "aging_rows").itertuples(index=False):
        out.append({"id_pais": _integer(r.id_pais), "nombre_pais": _cell(r.nombre_pais),
                    "capital": _cell(r.capital), "continente": _cell(r.continente), "region": _cell(r.region),
                    "poblacion": _decimal(r.poblacion),
                    "tasa_de_envejecimiento": _decimal(r.tasa_de_envejecimiento)})
    return out


def integrated(data_dir):
    costs = [c for c in cost_lines(data_dir) if c["reason"] is None]
    prices = [p for p in price_rows(data_dir) if p["reason"] is None]
    aging = [dict(a, nombre_pais=a["nombre_pais"].strip()) for a in aging_rows(data_dir)
             if a["nombre_pais"] is not None]
    by_price, by_aging = {}, {}
    for p in prices:
        by_price.setdefault(p["pais"], []).append(p)
    for a in aging:
        by_aging.setdefault(a["nombre_pais"], []).append(a)
    out = []
    for c in costs:
        for p in by_price.get(c["pais"], []):
            for a in by_aging.get(c["pais"], []):
                row = {k: c[k] for k in ["pais", "continente", "region", "capital", "poblacion"]}
                row["tasa_de_envejecimiento"] = a["tasa_de_envejecimiento"]
                row.update({f"costo_{t}_{cat}": c[f"costo_{t}_{cat}"] for cat in CATS for t, _ in TIERS})
                row["precio_big_mac_usd"] = p["precio_big_mac_usd"]
                out.append(row)
    return out


def r2(x):
    """Round half away from zero on the shortest decimal text of the double."""
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def total(row, tier):
    vals = [row[f"costo_{tier}_{c}"] for c in CATS]
    if any(v is None for v in vals):
        return None
    s = vals[0]
    for v in vals[1:]:
        s = s + v
    return s
