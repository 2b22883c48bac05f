"""The common country table and the schema of nested documents, against plain Python."""

import json
from collections import Counter, defaultdict

import pytest

from viatico import jobs
from viatico.plans import country_sheets
from viatico.session import Workspace
from viatico.sinks.snapshots import LoadRejected
from viatico.sources import landing


def test_country_table_holds_both_sheets(spark, data_dir):
    aging, population = jobs.stage_aging_sheet(spark, data_dir).collect(), jobs.stage_population_sheet(spark, data_dir).collect()
    names = country_sheets.COUNTRY_SCHEMA.names
    rows = [{"sheet": "envejecimiento", **r.asDict(), "id": str(r.id_pais), "pais": r.nombre_pais} for r in aging]
    rows += [{"sheet": "poblacion_costos", **r.asDict(), "id": r["_id"]} for r in population]
    expected = Counter(tuple(r.get(n) for n in names) for r in rows)
    assert Counter(map(tuple, jobs.load_country_sheets(spark, data_dir).collect())) == expected


def test_sheets_under_other_names(spark, small_dir, scratch_dir):
    ws = Workspace(spark, scratch_dir, "country_sheets")
    aging, population = landing.aging_cells(spark, small_dir), landing.population_cells(spark, small_dir)
    renamed = aging.withColumnsRenamed({"id_pais": "Numero", "nombre_pais": "Nombre Comun"})
    with pytest.raises(country_sheets.MissingColumns, match="id_pais, nombre_pais"):
        country_sheets.load_country_sheets(renamed, population, ws)
    with pytest.raises(LoadRejected):
        country_sheets.load_country_sheets(aging.union(aging), population, ws)
    assert not spark.catalog.tableExists(ws.table(country_sheets.COUNTRY_TABLE).replace("`", ""))
    published = country_sheets.load_country_sheets(renamed, population.drop("poblacion"), ws,
                                                   {"id": "numero", "pais": "nombre_comun"})
    stored = spark.read.parquet(published.path)
    names = [r.pais for r in stored.where("sheet = 'envejecimiento'").collect()]
    assert len(names) == aging.count() and len(set(names)) > 100
    assert stored.where("sheet = 'poblacion_costos' and poblacion is not null").count() == 0


def test_top_level_fields_agree_with_the_field_profile(spark, data_dir):
    per_field = defaultdict(int)
    for r in jobs.document_schema(spark, data_dir).collect():
        if "[" not in r.path and r.path.count("/") == 1:
            per_field[r.collection, r.path[1:]] += r.documents
    assert per_field == {(r.collection, r.field): r.documents for r in jobs.field_profile(spark, data_dir).collect()}
