"""Each job that has reference SQL beside its code returns what DuckDB
computes from that SQL over the same tables, including the odd tables
with NULLs, repeated rows and repeated keys."""

import math
import os
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest

from ledgerline import jobs

PACKAGE = Path(jobs.__file__).parent
SQL_FILES = sorted(PACKAGE.rglob("*.sql"))
# Model-free jobs that take several seconds each run only on the odd tables.
TABLE_SETS = ["odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((_norm(tuple(r)) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for name in TABLE_SETS:
        folder = os.path.join(data_root, name)
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
        cons[name] = (folder, con)
    return cons


def test_every_sql_file_names_a_job():
    assert SQL_FILES
    for path in SQL_FILES:
        assert callable(getattr(jobs, path.stem, None)), path.stem


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_job_matches_reference_sql(spark, duck, sql_file, table_set):
    folder, con = duck[table_set]
    expected = _sorted(con.execute(sql_file.read_text()).fetchall())
    got = _sorted(getattr(jobs, sql_file.stem)(spark, folder).collect())
    assert got == expected
