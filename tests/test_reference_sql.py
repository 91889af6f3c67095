"""Every job with reference SQL returns what that SQL returns in DuckDB, on the smallest scale."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from taxilens import jobs
from taxilens.plans import sql as reference_sql

TABLES = ("trips", "taxi_zones", "trip_csv_lines", "app_rides")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _data_dirs() -> list[str]:
    # The smallest scale, and the odd-rows copy (NULLs, repeated rows and keys) when present.
    root = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(root, "sf0.001")]
    if os.path.isdir(os.path.join(root, "odd")):
        dirs.append(os.path.join(root, "odd"))
    return dirs


_DUCKS: dict[str, duckdb.DuckDBPyConnection] = {}


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    if data_dir not in _DUCKS:
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        _DUCKS[data_dir] = con
    return _DUCKS[data_dir]


@pytest.mark.parametrize("data_dir", _data_dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, data_dir, name):
    df = getattr(jobs, name)(spark, data_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    res = _duck(data_dir).sql(reference_sql.load(name))
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert [c.lower() for c in df.columns] == [c.lower() for c in res.columns]
    assert got == want
