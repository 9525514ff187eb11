"""Jobs over whole landed files against plain loops."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

import brute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wipeframe.plans import landed, runs, sharing


def _files(tables_dir):
    return pq.read_table(f"{tables_dir}/landed_exports.parquet").to_pylist()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _time(text):
    try:
        return dt.datetime.strptime((text or "")[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _nested(files):
    for f in files:
        for _, pos, report in brute.reports_of(f["file_path"], f["content"])[1]:
            yield f, pos, brute.sections_of(report)


def _fates(files):
    records = brute.all_records((f["file_path"], f["content"]) for f in files)
    out = {}
    for f in files:
        reason, reports = brute.reports_of(f["file_path"], f["content"])
        out[f["file_path"]] = [reason or "read", len(reports), *[0] * 7]
    for (path, *_), _ in records:
        out[path][2] += 1
        out[path][3] += 1
    last = {}
    for (path, *_), fields in brute.distinct(records):
        out[path][3] -= 1
        if fields.get("description.document_id") is None:
            out[path][4] += 1
            continue
        out[path][5] += 1
        serial = fields.get("erasure.target.serial")
        if serial is None:
            out[path][6] += 1
            continue
        unit = serial.replace("IMEI:", ""), fields.get("erasure.state") == "Successful"
        if unit in last:
            out[last[unit]][7] += 1
            out[last[unit]][8] -= 1
        out[path][8] += 1
        last[unit] = path
    return {path: tuple(row) for path, row in out.items()}


def test_every_erasure_has_a_fate(spark, tables):
    got = {r[0]: tuple(r[1:]) for r in landed.landed_export_run(spark, tables).collect()}
    assert got == _fates(_files(tables))
    assert all(r[2] == r[3] + r[4] + r[5] and r[5] == r[6] + r[7] + r[8] for r in got.values())


def test_run_writes_its_account(spark, odd_dir, scratch_dir):
    runs.run_landed_export(spark, odd_dir, f"file://{scratch_dir}", permissive=True)
    account = spark.read.parquet(f"{scratch_dir}/account").collect()
    assert {r[0]: tuple(r[1:]) for r in account} == {p: (*f[:6], *f[6:]) for p, f in _fates(_files(odd_dir)).items()}
    assert len(os.listdir(f"{scratch_dir}/files")) == sum(r.n_device_files for r in account) > 0


def test_landing_delays(spark, tables):
    delays = {}
    for f, _, nested in _nested(_files(tables)):
        reported = _time(nested["description"].get("description.document_log.log_entry.date"))
        if reported:
            landed_at = f["landed_at"] if f["landed_at"].tzinfo else f["landed_at"].replace(tzinfo=dt.timezone.utc)
            delays.setdefault((f["site"], reported.date().replace(day=1)), []).append((landed_at - reported) / dt.timedelta(hours=1))
    pick = lambda ds, p: sorted(ds)[-(-len(ds) * p // 100) - 1]
    want = {k: (len(ds), min(ds), pick(ds, 50), pick(ds, 90), pick(ds, 99), max(ds)) for k, ds in delays.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in landed.landing_delay_by_site(spark, tables).collect()}
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_unerased_storage(spark, tables):
    disks, unknown = {}, []
    for f, pos, nested in _nested(_files(tables)):
        imei = nested["hardware"].get("hardware.system.imei")
        done = [e for e in nested["erasures"] if e.get("erasure.state") == "Successful"]
        for k, d in enumerate(nested["disks"], 1):
            typed = lambda e: "erasure.target.type" in e and "disk.type" in d and e["erasure.target.type"] == d["disk.type"]
            covered = bool(done) if len(nested["disks"]) == 1 else any(map(typed, done))
            serial = d.get("disk.serial")
            if imei is None or re.fullmatch("0+", imei) or serial is None:
                unknown.append((f["file_path"], pos, k, f["site"], imei, serial, covered))
                continue
            reported = _time(nested["description"].get("description.document_log.log_entry.date"))
            disks.setdefault((imei, serial), []).append((reported is not None, reported or 0, f["file_path"], pos, covered, f["site"]))
    want = set()
    for disk, seen in disks.items():
        known, reported, path, pos, covered, site = max(seen)
        if not covered:
            want.add((*disk, path, pos, reported if known else None, site, any(s[4] for s in seen)))
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    got = {(*r[:4], utc(r[4]), *r[5:]) for r in landed.unerased_storage(spark, tables).collect()}
    assert got == want
    listed = [tuple(r) for r in landed.unidentified_storage(spark, tables).collect()]
    assert sorted(listed, key=str) == sorted(unknown, key=str)


def test_typed_table_and_unreadable_values(spark, tables):
    clean = dict(brute.clean(brute.all_records((f["file_path"], f["content"]) for f in _files(tables))))
    rows = sharing.erasure_table_load(spark, tables).collect()
    listed = {(*r[:3], r.field): r.value for r in sharing.unreadable_values(spark, tables).collect()}
    assert {tuple(r[:3]) for r in rows} == set(clean)

    def moment(text):
        if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}", text, re.A):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z").astimezone(dt.timezone.utc)
        except ValueError:
            return None

    def clock(text):
        parts = re.fullmatch(r"(\d{2,}):([0-5]\d):([0-5]\d)", text, re.A)
        return parts and sum(int(p) * n for p, n in zip(parts.groups(), (3600, 60, 1), strict=True))

    number = lambda text: int(text) if re.fullmatch("[0-9]+", text) and int(text) < 2**63 else None
    read = {"erased_at": moment, "duration_s": clock, "capacity_bytes": number, "battery_cycles": number, "verified": {"true": True, "false": False}.get}
    for r in rows:
        fields, wrong = clean[tuple(r[:3])], 0
        for name, convert in read.items():
            key = sharing.CONVERTED[name][0]
            text = fields.get(key)
            value = None if text is None else convert(text)
            got = r[name].astimezone(dt.timezone.utc) if name == "erased_at" and r[name] else r[name]
            assert got == value, (name, text)
            assert listed.get((*r[:3], key)) == (text if text is not None and value is None else None)
            wrong += text is not None and value is None
        assert r.n_unreadable == wrong
    assert sum(r.n_unreadable for r in rows) == len(listed)


def test_pseudonyms(spark, tables):
    def token(key, value):
        step = key.rsplit(".", 1)[-1]
        if value is None or key == "user_data.fields.comments":
            return None
        if step in sharing.IDENTIFYING or any(p in step for p in ("imei", "meid", "serial")):
            return hashlib.sha256(("s" + value.replace("IMEI:", "")).encode()).hexdigest()
        return value

    clean = dict(brute.clean(brute.all_records((f["file_path"], f["content"]) for f in _files(tables))))
    got = {tuple(r[:3]): r.fields for r in sharing.pseudonymized_records(spark, tables, "s").collect()}
    assert got == {k: {key: token(key, v) for key, v in f.items()} for k, f in clean.items()}


def test_values_with_line_ends(spark):
    """Made-up values that end with a newline are neither numbers nor clean text."""
    from wipeframe.functions import values as V

    df = spark.createDataFrame([("000\n", "2025-01-02 03:04:05\n", "a\r\n<b>")], "s string, t string, x string")
    row = df.select(V.is_device_serial(F.col("s")), V.local_timestamp(F.col("t")), V.xml_escape(F.col("x"))).first()
    assert tuple(row) == (True, None, "a&#13;\n&lt;b&gt;")
