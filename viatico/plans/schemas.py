"""Names and types of the warehouse's sources and tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The four cost collections, one per continent, named as exported.
COST_COLLECTIONS = ["africa", "america", "asia", "europa"]

# The continent each cost collection's documents should name, compared exactly.
COLLECTION_CONTINENT = {"africa": "África", "america": "América", "asia": "Asia", "europa": "Europa"}

# Key spellings accepted in documents; the first present one wins.
COUNTRY_KEYS = ["país", "pais"]
REGION_KEYS = ["región", "region"]
POPULATION_KEYS = ["población", "poblacion"]

# Nested daily-cost object: category -> tier -> price.
COSTS_KEY = "costos_diarios_estimados_en_dólares"
CATEGORIES = ["hospedaje", "comida", "transporte", "entretenimiento"]
TIERS = {"bajo": "precio_bajo_usd", "promedio": "precio_promedio_usd", "alto": "precio_alto_usd"}

# Flat cost columns, category-major: costo_bajo_hospedaje, costo_promedio_hospedaje, ...
COST_COLUMNS = [f"costo_{tier}_{cat}" for cat in CATEGORIES for tier in TIERS]

PRICE_KEY = "precio_big_mac_usd"

WAREHOUSE_TABLE = "datos_integrados"
REVISED_WAREHOUSE_TABLE = "datos_integrados_revisados"
AGING_TABLE = "envejecimiento"
POPULATION_TABLE = "poblacion_costos"
PRICE_COLLECTION = "big_mac"

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AGING_SCHEMA = _struct([
    ("id_pais", _L), ("nombre_pais", _S), ("capital", _S), ("continente", _S),
    ("region", _S), ("poblacion", _D), ("tasa_de_envejecimiento", _D),
])

POPULATION_SCHEMA = _struct([
    ("_id", _S), ("continente", _S), ("pais", _S), ("poblacion", _D),
    ("costo_bajo_hospedaje", _L), ("costo_promedio_comida", _L),
    ("costo_bajo_transporte", _L), ("costo_promedio_entretenimiento", _L),
])

COST_ATTRIBUTES = [("pais", _S), ("continente", _S), ("region", _S), ("capital", _S), ("poblacion", _D)]

EXTRACT_COSTS_SCHEMA = _struct([("doc_line_id", _L), *COST_ATTRIBUTES, *[(c, _D) for c in COST_COLUMNS]])

INTEGRATED_COLUMNS = ["pais", "continente", "region", "capital", "poblacion", "tasa_de_envejecimiento",
                      *COST_COLUMNS, PRICE_KEY]

WAREHOUSE_SCHEMA = _struct([
    ("pais", _S), ("continente", _S), ("region", _S), ("capital", _S), ("poblacion", _D),
    ("tasa_de_envejecimiento", _D), *[(c, _D) for c in COST_COLUMNS], (PRICE_KEY, _D),
    ("ultima_actualizacion", _S),
])

INTEGRATED_SCHEMA = _struct([(f.name, f.dataType) for f in WAREHOUSE_SCHEMA.fields[:-1]])
