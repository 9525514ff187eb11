"""Reports on landed files against direct Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from wipeframe.plans import analytics, pulls

REASONS = ("null", "empty", "dtd", "malformed")
REPORT_DATE = "description.document_log.log_entry.date"


@pytest.fixture(scope="module")
def landed(odd_dir):
    rows = pq.read_table(f"{odd_dir}/landed_exports.parquet").to_pylist()
    return [r | {"landed_at": r["landed_at"].replace(tzinfo=None)} for r in rows]


def _time(text):
    try:
        return dt.datetime.strptime((text or "")[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def test_reject_rate_by_site(spark, odd_dir, landed):
    want = {}
    for r in landed:
        want.setdefault((r["site"], r["landed_at"].strftime("%Y-%m")), Counter())[brute.read(r["content"])[0]] += 1
    assert any(n[reason] for n in want.values() for reason in REASONS)
    got = pulls.reject_rate_by_site(spark, odd_dir).collect()
    assert len(got) == len(want)
    for r in got:
        n = want[r.site, str(r.month)[:7]]
        rejected = n.total() - n[None]
        assert (r.n_files, r.n_rejected, r.reject_share) == (n.total(), rejected, pytest.approx(rejected / n.total()))
        assert [r[f"n_{reason}"] for reason in REASONS] == [n[reason] for reason in REASONS]


@pytest.mark.parametrize("days", [0, 2])
def test_late_landings(spark, odd_dir, landed, days):
    want = {}
    for r in landed:
        _, reports = brute.reports_of(r["file_path"], r["content"])
        times = [_time(brute.sections_of(x)["description"].get(REPORT_DATE)) for _, _, x in reports]
        newest = max((t for t in times if t), default=None)
        if newest and r["landed_at"] - newest > dt.timedelta(days=days):
            want[r["file_path"]] = (r["site"], r["landed_at"], newest, pytest.approx((r["landed_at"] - newest).total_seconds() / 3600))
    got = analytics.late_landings(spark, odd_dir, days).collect()
    assert {r.file_path: tuple(r[1:]) for r in got} == want
    assert len(got) == len(want) and (want or days)
