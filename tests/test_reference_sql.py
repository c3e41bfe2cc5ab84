"""Spark jobs agree with the DuckDB reference SQL kept beside the operators."""

import math
import os

import duckdb
import pytest

from dugout.plans import jobs
from dugout.plans.reference import AUDIT_COLUMNS, measures_sql, reference_sql
from dugout.sources.feeds import FEEDS

TABLES = ["roster_loads", *FEEDS]
REFERENCE = reference_sql()
MEASURES = measures_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    # "odd" is a small copy with nulls, repeated rows and repeated keys, used when present
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_every_reference_has_a_job():
    assert REFERENCE and all(hasattr(jobs, name) for name in REFERENCE)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, duck, tables, name):
    df = getattr(jobs, name)(spark, tables)
    rel = duck.execute(REFERENCE[name])
    assert [d[0] for d in rel.description] == df.columns
    want = _rows(rel.fetchall())
    got = _rows(df.collect())
    assert len(got) == len(want)
    assert got == want


def test_measures_cover_queries_without_full_reference():
    assert MEASURES and all(hasattr(jobs, name) and name not in REFERENCE for name in MEASURES)


@pytest.mark.parametrize("name", sorted(MEASURES))
def test_job_matches_reference_sql_without_audit_columns(spark, duck, tables, name):
    df = getattr(jobs, name)(spark, tables)
    df = df.drop(*[c for c in AUDIT_COLUMNS if c in df.columns])
    rel = duck.execute(MEASURES[name])
    assert [d[0] for d in rel.description] == df.columns
    want = _rows(rel.fetchall())
    got = _rows(df.collect())
    assert len(got) == len(want)
    assert got == want
