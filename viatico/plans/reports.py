"""Reports over the published warehouse.

Each takes the warehouse rows as a DataFrame (normally ``spark.table`` of the
published table).  Measures are rounded to 2 decimals, halves away from zero; daily
totals add the four categories left to right, so a missing category makes the total
NULL.  Ties are broken by country (or continent) so the output order is stable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from viatico.functions.columns import filter_present, round2, row_total, scale_units
from viatico.operators.analytics import approx_quantiles, group_summary, sort_groups, top_k
from viatico.plans.schemas import CATEGORIES


def avg_day() -> Column:
    """Average daily cost: lodging + food + transport + entertainment averages."""
    return row_total(*[f"costo_promedio_{c}" for c in CATEGORIES])


def low_day() -> Column:
    """Low daily cost: the four low-tier costs added."""
    return row_total(*[f"costo_bajo_{c}" for c in CATEGORIES])


def place(order: list[Column], wanted: bool) -> list[Column]:
    """The column ``position``, counted from 1 in ``order``, if wanted; for ranked reports only, as one task counts."""
    return [F.row_number().over(Window.orderBy(*order)).alias("position")] if wanted else []


def price_vs_lodging(w: DataFrame, k: int = 15) -> DataFrame:
    """Countries with the highest rounded burger price, with lodging, food and daily cost."""
    rows = filter_present(w, ["precio_big_mac_usd", "costo_promedio_hospedaje"]).select(
        "pais", "continente",
        round2("precio_big_mac_usd").alias("precio_big_mac_usd"),
        round2("costo_promedio_hospedaje").alias("costo_promedio_hospedaje_usd"),
        round2("costo_promedio_comida").alias("costo_promedio_comida_usd"),
        round2(avg_day()).alias("costo_diario_promedio_usd"))
    return top_k(rows, k, [F.desc("precio_big_mac_usd"), F.asc("pais")])


def price_vs_lodging_brief(w: DataFrame, k: int = 12, numbered: bool = False) -> DataFrame:
    """As :func:`price_vs_lodging`, ranked on the unrounded price, brief column names."""
    rows = filter_present(w, ["precio_big_mac_usd", "costo_promedio_hospedaje"])
    order = [F.desc("precio_big_mac_usd"), F.asc("pais")]
    return top_k(rows, k, order).select(
        *place(order, numbered),
        "pais", "continente",
        round2("precio_big_mac_usd").alias("big_mac_usd"),
        round2("costo_promedio_hospedaje").alias("hospedaje_prom_usd"),
        round2("costo_promedio_comida").alias("comida_prom_usd"),
        round2(avg_day()).alias("costo_diario_total_usd"))


def aging_vs_entertainment(w: DataFrame, k: int = 15) -> DataFrame:
    """The oldest countries by ageing rate, with entertainment costs and population in millions."""
    rows = filter_present(w, ["tasa_de_envejecimiento"])
    ranked = top_k(rows, k, [F.desc("tasa_de_envejecimiento"), F.asc("pais")])
    return ranked.select(
        "pais", "continente",
        round2("tasa_de_envejecimiento").alias("tasa_envejecimiento_pct"),
        round2("costo_promedio_entretenimiento").alias("costo_prom_entretenimiento_usd"),
        round2("costo_bajo_entretenimiento").alias("costo_bajo_entretenimiento_usd"),
        round2(scale_units("poblacion")).alias("poblacion_millones"))


def aging_vs_entertainment_brief(w: DataFrame, k: int = 12, numbered: bool = False) -> DataFrame:
    """The oldest countries by ageing rate, with region and the three entertainment tiers."""
    rows = filter_present(w, ["tasa_de_envejecimiento"])
    order = [F.desc("tasa_de_envejecimiento"), F.asc("pais")]
    return top_k(rows, k, order).select(
        *place(order, numbered),
        "pais", "continente", "region",
        round2("tasa_de_envejecimiento").alias("tasa_envej_pct"),
        round2("costo_bajo_entretenimiento").alias("entret_bajo_usd"),
        round2("costo_promedio_entretenimiento").alias("entret_prom_usd"),
        round2("costo_alto_entretenimiento").alias("entret_alto_usd"))


def cheapest_destinations(w: DataFrame, k: int = 15) -> DataFrame:
    """Countries with the lowest complete low daily cost."""
    rows = filter_present(w, [f"costo_bajo_{c}" for c in CATEGORIES]).select(
        "pais", "continente", "region",
        round2(low_day()).alias("costo_diario_minimo_usd"),
        round2(avg_day()).alias("costo_diario_promedio_usd"),
        round2("tasa_de_envejecimiento").alias("tasa_envejecimiento_pct"),
        round2("precio_big_mac_usd").alias("precio_big_mac_usd"))
    return top_k(rows, k, [F.asc("costo_diario_minimo_usd"), F.asc("pais")])


def cheapest_destinations_brief(w: DataFrame, k: int = 12, numbered: bool = False) -> DataFrame:
    """Cheapest by low daily cost among countries with low lodging and ageing rate.

    A country missing another low cost has a NULL total and ranks first.
    """
    rows = filter_present(w, ["costo_bajo_hospedaje", "tasa_de_envejecimiento"]).select(
        "pais", "continente", "region",
        round2(low_day()).alias("costo_diario_minimo_usd"),
        round2(avg_day()).alias("costo_diario_promedio_usd"),
        round2("tasa_de_envejecimiento").alias("tasa_envej_pct"),
        round2("precio_big_mac_usd").alias("big_mac_usd"))
    order = [F.asc_nulls_first("costo_diario_minimo_usd"), F.asc("pais")]
    return top_k(rows, k, order).select(*place(order, numbered), "*")


SUMMARY_NAMES = {
    "full": ["num_paises", "tasa_envej_promedio", "big_mac_promedio_usd", "costo_diario_prom_usd",
             "costo_diario_min_prom_usd"],
    "brief": ["paises", "envej_prom_pct", "big_mac_prom_usd", "costo_diario_prom_usd", "costo_diario_min_usd"],
}


def continent_summary(w: DataFrame, names: str = "full", numbered: bool = False) -> DataFrame:
    """Per continent: countries and averages of ageing rate, burger price, daily and low cost.

    The empty continent is a group of its own; a NULL continent is left out.
    """
    count_name, rate, price, day, low = SUMMARY_NAMES[names]
    grouped = group_summary(w.where(F.col("continente").isNotNull()), "continente", count_name, {
        rate: F.col("tasa_de_envejecimiento"), price: F.col("precio_big_mac_usd"),
        day: avg_day(), low: low_day()})
    rounded = grouped.select("continente", count_name, *[round2(c).alias(c) for c in [rate, price, day, low]])
    order = [F.desc_nulls_last(day), F.asc("continente")]
    return sort_groups(rounded.select(*place(order, numbered), "*"), order)


def continent_summary_brief(w: DataFrame, numbered: bool = False) -> DataFrame:
    """The continent summary under the brief report's column names."""
    return continent_summary(w, names="brief", numbered=numbered)


BRIEF_REPORTS = {
    "price_vs_lodging_brief": price_vs_lodging_brief,
    "aging_vs_entertainment_brief": aging_vs_entertainment_brief,
    "cheapest_destinations_brief": cheapest_destinations_brief,
    "continent_summary_brief": continent_summary_brief,
}


def all_brief_reports(w: DataFrame) -> DataFrame:
    """The four brief reports as one table: (report, position, name, measure, value)."""
    parts = []
    for report, build in BRIEF_REPORTS.items():
        rows = build(w, numbered=True)
        measures = [name for name, kind in rows.dtypes if kind in ("double", "bigint")]
        name = "pais" if "pais" in rows.columns else "continente"
        parts.append(rows.select(F.lit(report).alias("report"), "position", F.col(name).alias("name"), F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))))
    return reduce(DataFrame.unionByName, parts)


def relationships(w: DataFrame) -> DataFrame:
    """Whether the values that the reports compare rise together: Pearson's coefficient.

    One row per question and continent, and one per question over all countries, whose
    continent is NULL.  ``countries`` have both values; with fewer than two of them, or
    with a value that never differs, there is no coefficient.
    """
    questions = {"price_lodging": (F.col("precio_big_mac_usd"), F.col("costo_promedio_hospedaje")),
                 "aging_entertainment": (F.col("tasa_de_envejecimiento"), F.col("costo_promedio_entretenimiento")),
                 "aging_low_cost": (F.col("tasa_de_envejecimiento"), low_day())}
    pairs = w.select("continente", F.inline(F.array(*[
        F.struct(F.lit(q).alias("question"), F.when(y.isNotNull(), x).alias("x"), F.when(x.isNotNull(), y).alias("y"))
        for q, (x, y) in questions.items()])))
    differ = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    measures = [F.count("x").alias("countries"), F.when(differ, F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))).alias("correlation")]
    columns = ["question", "continente", "countries", "correlation"]
    overall = pairs.groupBy("question").agg(*measures).withColumn("continente", F.lit(None).cast("string"))
    return (pairs.where("continente is not null").groupBy("question", "continente").agg(*measures).select(*columns)
            .unionByName(overall.select(*columns)))


def daily_cost_quantiles(w: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the average daily cost per continent."""
    rows = w.where(F.col("continente").isNotNull()).select("continente", avg_day().alias("avg_day"))
    rows = rows.where(F.col("avg_day").isNotNull())
    return approx_quantiles(rows, "continente", "avg_day", {"p50": 0.5, "p90": 0.9}, accuracy)
