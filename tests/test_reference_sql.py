"""Each report with reference SQL returns the same rows as that SQL run by DuckDB over the raw
tables (registered as views under their names)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from molarwatch.plans import oracle
from molarwatch.plans import reports

TABLES = ["reviews", "patients", "visits", "incoming_reviews", "model_responses", "relabels", "appeals",
          "staffing", "policy_grid"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root.rstrip('/')}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(oracle.all_sql()))
def test_report_equals_reference_sql(spark, duck, folder, name):
    expected = duck.execute(oracle.all_sql()[name])
    cols = [d[0] for d in expected.description]
    want = _rows(expected.fetchall())
    got_df = getattr(reports, name)(spark, folder)
    assert got_df.columns == cols
    got = _rows(got_df.collect())
    assert sum(want.values()) > 0
    assert got == want
