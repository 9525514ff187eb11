"""Jobs whose result plain SQL over the input tables can state, compared
with DuckDB running that SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from wipeframe.plans import devices, pulls
from wipeframe.streaming import jobs as streaming_jobs

TABLES = ["landed_exports", "export_pulls", "device_units", "export_requests", "search_terms"]

CASES = [
    (pulls.triage_responses, pulls.TRIAGE_RESPONSES_SQL),
    (pulls.pull_gaps, pulls.PULL_GAPS_SQL),
    (streaming_jobs.pull_error_streaks, pulls.PULL_ERROR_STREAKS_SQL),
    (devices.unit_store_quality, devices.UNIT_STORE_QUALITY_SQL),
    (devices.unit_store_conflicts, devices.UNIT_STORE_CONFLICTS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, scale):
    tables_dir = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = job(spark, tables_dir).collect()
    assert _rows(got) == _rows(want)
