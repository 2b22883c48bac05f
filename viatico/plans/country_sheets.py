"""Both relational sheets in one country table, through maps from its columns to theirs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F, types as T

from viatico.functions.columns import conform_schema, normalize_headers
from viatico.operators.quality import preview
from viatico.plans.schemas import AGING_SCHEMA, AGING_TABLE, POPULATION_SCHEMA, POPULATION_TABLE
from viatico.plans.staging import check_key, type_sheet
from viatico.session import Workspace
from viatico.sinks.snapshots import Published, replace_table

log = logging.getLogger(__name__)

COUNTRY_TABLE = "paises"
AGING_MAP = {"id": "id_pais", "pais": "nombre_pais"}
POPULATION_MAP = {"id": "_id"}


def _renamed(schema: T.StructType, sources: dict[str, str]) -> T.StructType:
    targets = {source: target for target, source in sources.items()}
    return T.StructType([T.StructField(targets.get(f.name, f.name), f.dataType) for f in schema])


_AGING, _POPULATION = _renamed(AGING_SCHEMA, AGING_MAP), _renamed(POPULATION_SCHEMA, POPULATION_MAP)
_TYPES = {f.name: f.dataType for f in [*_AGING, *_POPULATION]} | {"sheet": T.StringType(), "id": T.StringType()}
COUNTRY_SCHEMA = T.StructType([T.StructField(name, _TYPES[name]) for name in (
    "sheet", "id", "pais", "continente", "region", "capital", "poblacion", "tasa_de_envejecimiento", "costo_bajo_hospedaje",
    "costo_promedio_comida", "costo_bajo_transporte", "costo_promedio_entretenimiento")])


class MissingColumns(ValueError):
    """A sheet lacks columns that its map needs."""


def select_mapped(df: DataFrame, targets: list[str], sources: dict[str, str], required: bool) -> DataFrame:
    """The target columns, each from the source that ``sources`` names, or from its own name.

    A source that the table lacks is an error where ``required``, else its target is NULL.
    """
    named = {target: sources.get(target, target) for target in targets}
    absent = [source for source in named.values() if source not in df.columns]
    if required and absent:
        raise MissingColumns(f"the sheet lacks {', '.join(absent)}")
    return df.select(*[(F.lit(None).cast("string") if source in absent else F.col(f"`{source}`")).alias(target)
                       for target, source in named.items()])


def load_country_sheets(aging_cells: DataFrame, population_cells: DataFrame, ws: Workspace,
                        aging_map: dict[str, str] = AGING_MAP, population_map: dict[str, str] = POPULATION_MAP) -> Published:
    """Replace the country table by the rows of both sheets; nothing is written if one fails its checks.

    Every column of the ageing sheet must be there; those that the population sheet lacks are NULL.
    """
    sheets = []
    for cells, schema, sources, table, required in ((aging_cells, _AGING, aging_map, AGING_TABLE, True),
                                                    (population_cells, _POPULATION, population_map, POPULATION_TABLE, False)):
        mapped = select_mapped(normalize_headers(cells), schema.names, sources, required)
        sheet = type_sheet(mapped, schema, table, "id", required)
        check_key(sheet)
        sheets.append(conform_schema(sheet.rows.withColumn("id", F.col("id").cast("string")).withColumn("sheet", F.lit(table)),
                                     COUNTRY_SCHEMA))
    published = replace_table(sheets[0].unionByName(sheets[1]), ws, COUNTRY_TABLE)
    stored = ws.spark.read.schema(COUNTRY_SCHEMA).parquet(published.path)
    published.counts = {r.sheet: r["count"] for r in stored.groupBy("sheet").count().collect()}
    for table in (AGING_TABLE, POPULATION_TABLE):
        first = preview(stored.where(F.col("sheet") == table), 3, order_by=["id"]).collect()
        log.info("%s: %d rows, beginning with %s", table, published.counts.get(table, 0), [r.asDict() for r in first])
    return published
