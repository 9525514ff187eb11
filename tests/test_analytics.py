"""Reports over clean records against direct Python versions."""

from __future__ import annotations

import datetime as dt
import re
import statistics

import pyarrow.parquet as pq
import pytest

import brute
from wipeframe.plans import analytics


@pytest.fixture(scope="module")
def clean_odd(data_root):
    t = pq.read_table(f"{data_root}/odd/landed_exports.parquet", columns=["file_path", "content"]).to_pylist()
    return brute.clean(brute.all_records([(r["file_path"], r["content"]) for r in t]))


def _utc(raw):
    if raw is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}", raw):
        return None
    try:
        return dt.datetime.strptime(raw, "%Y-%m-%dT%H:%M:%S%z").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _seconds(raw):
    m = re.fullmatch(r"(\d+):(\d{2}):(\d{2})", raw or "")
    return None if m is None else int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3])


def test_pass_rate_by_site_day(spark, odd_dir, clean_odd):
    want = {}
    for _, f in clean_odd:
        t = _utc(f.get("erasure.timestamp"))
        k = (f.get("user_data.fields.r_location"), f.get("user_data.fields.r_place"), t.date() if t else None)
        n, p = want.get(k, (0, 0))
        want[k] = (n + 1, p + (f.get("erasure.state") == "Successful"))
    got = {(r.location, r.place, r.day): (r.n_erasures, r.n_pass) for r in analytics.pass_rate_by_site_day(spark, odd_dir).collect()}
    assert got == want


def test_erasure_duration_stats(spark, odd_dir, clean_odd):
    groups = {}
    for _, f in clean_odd:
        s = _seconds(f.get("erasure.elapsed_time"))
        if s is not None:
            groups.setdefault(f.get("erasure.erasure_standard_name"), []).append(s)
    want = {k: (len(v), round(statistics.mean(v), 6), min(v), max(v), float(statistics.median(v))) for k, v in groups.items()}
    got = {r.standard: (r.n, round(r.mean_s, 6), r.min_s, r.max_s, r.median_s) for r in analytics.erasure_duration_stats(spark, odd_dir).collect()}
    assert got == want


def test_device_attempt_history(spark, odd_dir, clean_odd):
    per = {}
    for key, f in clean_odd:
        raw = f.get("erasure.target.serial")
        serial = None if raw is None else raw.replace("IMEI:", "")
        if serial is None or re.fullmatch(r"0+", serial):
            continue
        per.setdefault(serial, []).append((_utc(f.get("erasure.timestamp")), key, f.get("erasure.state") == "Successful"))
    want = set()
    for serial, rows in per.items():
        rows.sort(key=lambda r: (r[0] is None, r[0] or dt.datetime.min, r[1]))
        passed = False
        for i, (t, key, ok) in enumerate(rows, 1):
            want.add((serial, i, t, *key, "Pass" if ok else "Fail", passed))
            passed = passed or ok
    got = {tuple(r) for r in analytics.device_attempt_history(spark, odd_dir).collect()}
    assert got == want


def _serial(f):
    raw = f.get("erasure.target.serial")
    return None if raw is None else raw.replace("IMEI:", "")


def test_site_rollup(spark, odd_dir, clean_odd):
    want = {}
    for _, f in clean_odd:
        region, loc, place = (f.get(f"user_data.fields.r_{k}") for k in ("region", "location", "place"))
        for level, key in ((3, (region, loc, place)), (2, (region, loc, None)), (1, (region, None, None)), (0, (None, None, None))):
            n, p, devs = want.get((level, *key), (0, 0, set()))
            s = _serial(f)
            want[(level, *key)] = (n + 1, p + (f.get("erasure.state") == "Successful"), devs | ({s} if s is not None else set()))
    want = {k: (n, p, len(d)) for k, (n, p, d) in want.items()}
    got = {(r.level, r.region, r.location, r.place): (r.n_erasures, r.n_pass, r.n_devices) for r in analytics.site_rollup(spark, odd_dir).collect()}
    assert got == want


def test_workstation_sessions(spark, odd_dir, clean_odd):
    per = {}
    for _, f in clean_odd:
        t, ws = _utc(f.get("erasure.timestamp")), f.get("user_data.fields.r_workstation")
        if t is not None and ws is not None:
            per.setdefault(ws, []).append((t, f.get("erasure.state") == "Successful"))
    want = set()
    for ws, rows in per.items():
        rows.sort()
        sessions = []
        for t, ok in rows:
            if not sessions or (t - sessions[-1][1]).total_seconds() > 1800:
                sessions.append([t, t, 0, 0])
            s = sessions[-1]
            s[1], s[2], s[3] = t, s[2] + 1, s[3] + ok
        for i, (a, b, n, p) in enumerate(sessions, 1):
            want.add((ws, i, a, b, n, p))
    got = {tuple(r) for r in analytics.workstation_sessions(spark, odd_dir).collect()}
    assert got == want


def test_retest_and_never_passed(spark, odd_dir):
    hist = analytics.device_attempt_history(spark, odd_dir).collect()
    per = {}
    for r in hist:
        per.setdefault(r.serial, []).append(r)
    want_retest, want_never = {}, set()
    for serial, rows in per.items():
        timed = [r for r in rows if r.attempt_time is not None]
        fails = [r.attempt_time for r in timed if r.result == "Fail"]
        if fails:
            ff = min(fails)
            later = [r.attempt_time for r in timed if r.result == "Pass" and r.attempt_time > ff]
            if later:
                fp = min(later)
                n = sum(1 for r in timed if r.result == "Fail" and r.attempt_time < fp)
                want_retest[serial] = (ff, fp, n, round((fp - ff).total_seconds() / 3600, 9))
        if all(r.result == "Fail" for r in rows):
            times = [r.attempt_time for r in rows if r.attempt_time is not None]
            want_never.add((serial, len(rows), max(times) if times else None))
    got_retest = {r.serial: (r.first_fail, r.first_pass_after, r.n_fails_before, round(r.hours_to_pass, 9)) for r in analytics.retest_after_fail(spark, odd_dir).collect()}
    assert got_retest == want_retest
    got_never = {(r.serial, r.n_attempts, r.last_attempt) for r in analytics.never_passed_devices(spark, odd_dir).collect()}
    assert got_never == want_never


def test_disk_cases_and_profiles(spark, odd_dir, clean_odd):
    from wipeframe.plans import cleaning

    t = pq.read_table(f"{odd_dir}/landed_exports.parquet", columns=["file_path", "content"]).to_pylist()
    cases = {}
    for r in t:
        _, reps = brute.reports_of(r["file_path"], r["content"])
        for _, _, rep in reps:
            nested = brute.sections_of(rep)
            for e in nested["erasures"]:
                disks = nested["disks"]
                if not disks:
                    c = "no_disk"
                elif len(disks) == 1:
                    c = "one_disk"
                elif "erasure.target.type" not in e:
                    c = "type_absent"
                else:
                    m = sum(1 for d in disks if "disk.type" in d and d["disk.type"] == e["erasure.target.type"])
                    c = {0: "no_match", 1: "one_match"}.get(m, "overlay")
                cases[c] = cases.get(c, 0) + 1
    assert {r.case_name: r.n_records for r in analytics.disk_join_cases(spark, odd_dir).collect()} == cases

    total = len(clean_odd)
    keys = {}
    for _, f in clean_odd:
        for k, v in f.items():
            filled, empty = keys.get(k, (0, 0))
            keys[k] = (filled + (v is not None), empty + (v is None))
    want = {k: (fl, em, total - fl - em) for k, (fl, em) in keys.items()}
    got = {r.key: (r.n_filled, r.n_empty, r.n_absent) for r in cleaning.missing_profile(spark, odd_dir).collect()}
    assert got == want


def test_render_missing_words(spark, odd_dir, clean_odd):
    from wipeframe.plans import cleaning

    t = pq.read_table(f"{odd_dir}/landed_exports.parquet", columns=["file_path", "content"]).to_pylist()
    columns = brute.columns(brute.all_records([(r["file_path"], r["content"]) for r in t]))
    want = {}
    for key, f in clean_odd:
        for k, pos in columns.items():
            text = (f[k] if f[k] is not None else "None") if k in f else "nan"
            want[(*key, k)] = (pos, text)
    got = {(r.source_id, r.report_pos, r.erasure_pos, r.key): (r.col_pos, r.text) for r in cleaning.render_missing(spark, odd_dir).collect()}
    assert got == want


def test_identity_clusters_match_union_find(spark, odd_dir, clean_odd):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for _, f in clean_odd:
        s = _serial(f)
        if s is None or re.fullmatch(r"0+", s):
            continue
        parent.setdefault(s, s)
        for k in ("hardware.system.imei", "hardware.system.serial", "hardware.mobile_battery.battery_serial"):
            v = f.get(k)
            if v is not None and not re.fullmatch(r"0+", v):
                owners.setdefault((k, v), []).append(s)
    for serials in owners.values():
        for s in serials[1:]:
            a, b = find(serials[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for s in parent:
        groups.setdefault(find(s), []).append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r.serial: (r.cluster_id, r.cluster_size) for r in analytics.device_identity_clusters(spark, odd_dir).collect()}
    assert got == want


def test_failure_model_beats_base_rate(spark, data_root):
    rows = analytics.erasure_failure_model(spark, f"{data_root}/sf0.01").collect()
    held_out = [r for r in rows if r.split == "test"]
    failed = [r.p_fail for r in held_out if r.label]
    passed = [r.p_fail for r in held_out if not r.label]
    assert failed and passed
    ahead = sum((f > p) + (f == p) / 2 for f in failed for p in passed)
    assert ahead / (len(failed) * len(passed)) > 0.5
