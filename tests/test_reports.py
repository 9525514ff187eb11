"""Device, site and data-quality reports against direct Python versions."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from test_analytics import _seconds, _serial, _utc
from wipeframe.plans import analytics, cleaning

LOCATION, MODEL = "user_data.fields.r_location", "hardware.system.model"


@pytest.fixture(scope="module")
def records(odd_dir):
    rows = pq.read_table(f"{odd_dir}/landed_exports.parquet", columns=["file_path", "content"]).to_pylist()
    return brute.all_records([(r["file_path"], r["content"]) for r in rows])


@pytest.fixture(scope="module")
def clean(records):
    return brute.clean(records)


def _passed(f):
    return f.get("erasure.state") == "Successful"


def _number(text):
    return int(text) if re.fullmatch("[0-9]+", text or "") and int(text) < 1 << 63 else None


def _histories(clean):
    per = {}
    for key, f in clean:
        if _serial(f) is not None and not re.fullmatch("0+", _serial(f)):
            per.setdefault(_serial(f), []).append((_utc(f.get("erasure.timestamp")), key, f))
    return {s: sorted(rows, key=lambda r: (r[0] is None, r[0] or dt.datetime.min, r[1])) for s, rows in per.items()}


def _tally(rows):
    """Erasures, passes and distinct devices of each key."""
    out = {}
    for key, f in rows:
        n = out.setdefault(key, [0, 0, set()])
        n[0] += 1
        n[1] += _passed(f)
        n[2] |= {_serial(f)} - {None}
    return {k: (n, p, len(d)) for k, (n, p, d) in out.items()}


def test_latest_result_per_device(spark, odd_dir, clean):
    want = set()
    for serial, rows in _histories(clean).items():
        t, key, f = rows[-1]
        want.add((serial, t, "Pass" if _passed(f) else "Fail", key[0], len(rows), any(_passed(r[2]) for r in rows)))
    assert want and {tuple(r) for r in analytics.latest_result_per_device(spark, odd_dir).collect()} == want


def test_first_pass_yield_by_site(spark, odd_dir, clean):
    first = [rows[0] for rows in _histories(clean).values() if rows[0][0] is not None]
    want = _tally([((f.get(LOCATION), t.date().replace(day=1)), f) for t, _, f in first])
    got = {(r.location, r.month): (r.n_devices, r.n_first_pass, r["yield"]) for r in analytics.first_pass_yield_by_site(spark, odd_dir).collect()}
    assert want and got == {k: (n, p, p / n) for k, (n, p, _) in want.items()}


def test_multi_site_devices(spark, odd_dir, clean):
    visits = {s: list(dict.fromkeys(f[LOCATION] for _, _, f in rows if f.get(LOCATION) is not None)) for s, rows in _histories(clean).items()}
    want = {s: (len(v), v) for s, v in visits.items() if len(v) > 1}
    assert {r.serial: (r.n_locations, r.locations) for r in analytics.multi_site_devices(spark, odd_dir).collect()} == want


def test_battery_health_by_model(spark, odd_dir, clean):
    per = {}
    for rows in _histories(clean).values():
        f = rows[-1][2]
        if f.get(MODEL) is not None:
            per.setdefault(f[MODEL], []).append([_number(f.get(f"hardware.mobile_battery.battery_{k}")) for k in ("capacity_wear_level", "cycles")])
    want = {}
    for model, rows in per.items():
        wear, cycles = ([x for x in column if x is not None] for column in zip(*rows))
        mean = [pytest.approx(sum(x) / len(x)) if x else None for x in (wear, cycles)]
        want[model] = (len(rows), len(wear), mean[0], max(wear, default=None), mean[1])
    assert want and {r[0]: tuple(r[1:]) for r in analytics.battery_health_by_model(spark, odd_dir).collect()} == want


def test_lock_and_hourly_counts(spark, odd_dir, clean):
    locks = _tally([((f.get(LOCATION), f.get("hardware.system.find_my_iphone")), f) for _, f in clean])
    assert {(r[0], r[1]): tuple(r[2:]) for r in analytics.fmip_lock_report(spark, odd_dir).collect()} == locks
    timed = [(_utc(f.get("erasure.timestamp")), f) for _, f in clean]
    hours = _tally([((f.get("user_data.fields.r_workstation"), t.replace(minute=0, second=0)), f) for t, f in timed if t])
    assert {(r[0], r[1]): tuple(r[2:]) for r in analytics.workstation_hourly_throughput(spark, odd_dir).collect()} == hours


def test_os_version_distribution(spark, odd_dir, clean):
    os, version = (f"software.operating_system.{k}" for k in ("name", "version"))
    total = Counter(f.get(os) for _, f in clean)
    want = {k: (n, d, n / total[k[0]]) for k, (n, _, d) in _tally([((f.get(os), f.get(version)), f) for _, f in clean]).items()}
    assert {(r[0], r[1]): tuple(r[2:]) for r in analytics.os_version_distribution(spark, odd_dir).collect()} == want


def test_failure_messages(spark, odd_dir, clean):
    counts = Counter()
    for _, f in clean:
        if not _passed(f):
            counts[f.get("erasure.erasure_standard_name"), (f.get("erasure.erasure_details.failure.message") or "").strip() or "(none)"] += 1
    want = set()
    for standard in {s for s, _ in counts}:
        top = sorted((-n, m) for (s, m), n in counts.items() if s == standard)[:5]
        want |= {(standard, k, m, -n) for k, (n, m) in enumerate(top, 1)}
    assert want and {tuple(r) for r in analytics.failure_messages(spark, odd_dir).collect()} == want


def test_capacity_and_elapsed_time(spark, odd_dir, clean):
    sizes = {k: (_number(f.get("erasure.target.capacity")), _number(f.get("disk.capacity"))) for k, f in clean}
    want = {(*k, a, b, b / a if a else None) for k, (a, b) in sizes.items() if a is not None and b is not None and a != b}
    assert {tuple(r) for r in analytics.capacity_mismatch(spark, odd_dir).collect()} == want
    want = set()
    for key, f in clean:
        try:
            start, end = (dt.datetime.strptime(f.get(f"erasure.{k}_time") or "", "%Y-%m-%d %H:%M:%S") for k in ("start", "end"))
        except ValueError:
            continue
        span, stated = int((end - start).total_seconds()), _seconds(f.get("erasure.elapsed_time"))
        if stated is not None and (abs(span - stated) > 1 or span < 0):
            want.add((*key, span, stated, span - stated))
    assert {tuple(r) for r in analytics.elapsed_time_consistency(spark, odd_dir).collect()} == want


def test_key_catalog_and_truncation(spark, odd_dir, records):
    held = Counter(k for _, f in records for k in f)
    null = Counter(k for _, f in records for k, v in f.items() if v is None)
    want = {(k, k.split(".")[0], at, held[k], null[k]) for k, at in brute.columns(records).items()}
    assert {tuple(r) for r in cleaning.key_catalog(spark, odd_dir).collect()} == want
    kept = [(key, f) for key, f in brute.distinct(records) if f.get("description.document_id") is not None]
    names = {f"user_data.fields.{n}" for n in brute.TRUNCATED}
    cut = {(*key, k, len(v), 4000) for key, f in kept for k, v in f.items() if k in names and v is not None and len(v) > 4000}
    assert {tuple(r) for r in cleaning.truncation_audit(spark, odd_dir).collect()} == cut


def test_serial_prefix_anomalies(spark, odd_dir, clean):
    found = {}
    for _, f in clean:
        s = _serial(f)
        kind = "missing" if s is None else "placeholder" if re.fullmatch("0+", s) else None if re.fullmatch("[0-9]+", s) else "not_digits"
        if kind:
            found.setdefault(kind, []).append(f.get("erasure.target.serial"))
    want = {k: (min((v for v in values if v is not None), default=None), len(values)) for k, values in found.items()}
    assert {r.kind: (r.example, r.n_records) for r in cleaning.serial_prefix_anomalies(spark, odd_dir).collect()} == want


def test_models_technicians_and_outliers(spark, odd_dir, clean):
    """Counts per model and technician, and durations far from their mean."""
    models = {}
    for _, f in clean:
        if f.get("hardware.system.model") is not None:
            models.setdefault(f["hardware.system.model"], []).append(not _passed(f))
    rates = sorted(((-sum(v) / len(v), -len(v), m, sum(v)) for m, v in models.items() if len(v) >= 2))[:5]
    got = analytics.model_failure_top(spark, odd_dir, top=5, min_records=2).collect()
    assert [(r.rank, r.model, r.n, r.n_fail) for r in sorted(got)] == [(k, m, -n, bad) for k, (_, n, m, bad) in enumerate(rates, 1)]
    people = {}
    for _, f in clean:
        name = (f.get("user_data.fields.technician_name") or "").strip()
        if name:
            people.setdefault(name, []).append(_passed(f))
    assert {r.technician: (r.n_erasures, r.n_pass) for r in analytics.technician_activity(spark, odd_dir).collect()} == {k: (len(v), sum(v)) for k, v in people.items()}
    durations = {}
    for at, f in clean:
        seconds = re.fullmatch(r"(\d+):(\d\d):(\d\d)", f.get("erasure.elapsed_time") or "", re.A)
        if seconds:
            h, m, s = map(int, seconds.groups())
            durations.setdefault(f.get("erasure.erasure_standard_name"), {})[at] = h * 3600 + m * 60 + s
    far = set()
    for own in durations.values():
        mean, deviation = statistics.fmean(own.values()), statistics.pstdev(own.values())
        far |= {at for at, x in own.items() if deviation and abs(x - mean) > 2 * deviation}
    assert {tuple(r[:3]) for r in analytics.duration_outliers(spark, odd_dir, z_limit=2.0).collect()} == far
