"""Jobs against their reference SQL, run by DuckDB over the same raw tables."""

import math

import duckdb
import pytest

from viatico import jobs
from viatico.plans import sql
from viatico.sources.landing import LANDING_TABLES

JOBS = {
    "stage_aging_sheet": jobs.stage_aging_sheet,
    "stage_population_sheet": jobs.stage_population_sheet,
    "null_profile": jobs.null_profile,
    "cast_failures": jobs.cast_failures,
    "extract_aging": jobs.extract_aging,
    "late_arrivals": jobs.late_arrivals,
    "repeated_documents": jobs.repeated_documents,
}


def duck(data_dir, query):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def canonical(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def test_arrivals_per_day_batch_form_matches_sql(spark, data_dir):
    from viatico.sources import landing
    from viatico.streaming.arrivals import arrivals_per_day
    cols, expected = duck(data_dir, sql.load("arrivals_per_day"))
    got = arrivals_per_day(landing.cost_lines(spark, data_dir))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
