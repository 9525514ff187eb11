"""Search, legacy layout and export jobs against direct Python versions."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

import brute
from wipeframe.operators.legacy import LEGACY_COLUMNS
from wipeframe.plans import analytics, devices, pulls


def _table(tables_dir, name, columns=None):
    return pq.read_table(f"{tables_dir}/{name}.parquet", columns=columns).to_pylist()


def _ok_pulls(tables_dir):
    seen = {}
    for r in _table(tables_dir, "export_pulls"):
        seen.setdefault(r["pull_id"], r)
    return [r for r in seen.values() if r["status"] == 200 and r["body"]]


def _date19(text):
    try:
        return dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except (TypeError, ValueError):
        return None


def _passes(nested, terms):
    flat = {**nested["description"], **nested["hardware"], **nested["software"], **nested["user_data"]}
    for t in terms:
        if t["datatype"] == "date":
            path = "description.document_log.log_entry.date" if t["path"] == "report.report_date" else t["path"].lower()
            left, right = _date19(flat.get(path)), _date19(t["value"])
            if left is None or right is None:
                return False
            ok = {"gte": left >= right, "gt": left > right, "eq": left == right}.get(t["operator"], False)
        else:
            v = flat.get(t["path"].lower())
            ok = v is not None and t["operator"] == "eq" and v == t["value"]
        if not ok:
            return False
    return True


def _terms(tables_dir):
    out = {}
    for t in sorted(_table(tables_dir, "search_terms"), key=lambda t: (t["request_id"], t["term_pos"])):
        out.setdefault(t["request_id"], []).append(t)
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_search_reports_match(spark, tables):
    terms = _terms(tables)
    want = set()
    for p in _ok_pulls(tables):
        _, reps = brute.reports_of(p["pull_id"], p["body"])
        for _, pos, rep in reps:
            if _passes(brute.sections_of(rep), terms.get(p["request_id"], [])):
                want.add((p["request_id"], p["pull_id"], pos))
    got = {tuple(r) for r in pulls.search_reports(spark, tables).collect()}
    assert got == want


def test_select_paths_match(spark, tables):
    req = {r["request_id"]: r for r in _table(tables, "export_requests")}
    want = {}
    for p in _ok_pulls(tables):
        paths = req.get(p["request_id"], {}).get("column_paths")
        if paths is None:
            continue
        _, reps = brute.reports_of(p["pull_id"], p["body"])
        for _, pos, rep in reps:
            leaves = brute.leaves_of(rep)
            for i, path in enumerate(paths, 1):
                vals = [v if v is not None else "" for _, steps, _, _, _, v, _ in leaves if ".".join(steps).lower() == path.lower()]
                want[(p["pull_id"], pos, i)] = (path, "#".join(vals) if vals else None)
    got = {(r.source_id, r.report_pos, r.col_pos): (r.path, r.value) for r in pulls.select_paths(spark, tables).collect()}
    assert got == want


def _legacy(fields):
    serial = fields.get("erasure.target.serial")
    values = {c: "" for c in LEGACY_COLUMNS}
    values.update(
        serial_number=None if serial is None else serial.replace("IMEI:", ""),
        timestamp=fields.get("erasure.start_time"),
        result="Pass" if fields.get("erasure.state") == "Successful" else "Fail",
        software_name=fields.get("software.operating_system.name"),
        software_ver=fields.get("software.operating_system.version"),
        oem_name=fields.get("hardware.system.manufacturer"),
        model_name=fields.get("hardware.system.model"),
        model_region_name=fields.get("hardware.system.internal_model"),
        fmip_status=fields.get("hardware.system.find_my_iphone"),
        color=fields.get("hardware.system.device_color"),
        capacity=fields.get("erasure.target.capacity"),
        platform=fields.get("software.operating_system.name"),
        status=fields.get("erasure.state"),
    )
    return tuple(values[c] for c in LEGACY_COLUMNS)


def _landed_clean(tables):
    docs = [(r["file_path"], r["content"]) for r in _table(tables, "landed_exports", ["file_path", "content"])]
    return brute.clean(brute.all_records(docs)), brute.all_records(docs)


def test_legacy_and_last_units_match(spark, tables):
    clean, _ = _landed_clean(tables)
    want = {k: _legacy(f) for k, f in clean}
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in devices.legacy_projection(spark, tables).collect()}
    assert got == want
    last = {}
    for k, units in sorted(want.items()):
        if units[0] is not None:
            last[(units[0], units[4])] = k
    got_last = {(r.serial_number, r.result): (r.source_id, r.report_pos, r.erasure_pos) for r in devices.last_per_device_result(spark, tables).collect()}
    assert got_last == last


def test_raw_xml_reads_back(spark, small_dir):
    clean, records = _landed_clean(small_dir)
    columns = list(brute.columns(records))
    clean = dict(clean)
    rows = analytics.export_raw_xml(spark, small_dir).collect()
    assert len(rows) == len(clean)
    for r in rows:
        unit = ET.fromstring(r.xml).find("UNIT")
        assert [e.tag for e in unit] == columns
        fields = clean[(r.source_id, r.report_pos, r.erasure_pos)]
        assert [e.text or "" for e in unit] == [fields.get(c) or "" for c in columns]


def test_device_xml_reads_back(spark, small_dir):
    units = {(r.serial_number, r.result): r for r in devices.last_units(spark, small_dir).collect()}
    for r in devices.export_device_xml(spark, small_dir).collect():
        root = ET.fromstring(r.xml.encode("utf-8"))
        unit = root.find("UNIT")
        assert [e.tag for e in unit] == [c.upper() for c in LEGACY_COLUMNS]
        expected = units[(r.serial_number, r.result)]
        assert [e.text or "" for e in unit] == [expected[c] or "" for c in LEGACY_COLUMNS]
        assert "/" not in r.file_name and r.file_name.startswith("DATAWIPE_")


def test_percent_encoded_names(spark):
    from pyspark.sql import functions as F

    from wipeframe.functions.values import percent_encode

    # Made-up serials for the test.
    df = spark.createDataFrame([("../x",), ("..",), ("a b*é",), ("AZaz09-_.",)], "s string")
    got = [r[0] for r in df.select(percent_encode(F.col("s"))).collect()]
    assert got == ["..%2Fx", "%2E%2E", "a%20b%2A%C3%A9", "AZaz09-_."]


def _csv_field(v, delim=","):
    if v is None:
        return ""
    if any(c in v for c in (delim, '"', "\r", "\n")):
        return '"' + v.replace('"', '""') + '"'
    return v


def test_csv_lines_follow_quoting_rule(spark, tables):
    cells = {}
    for r in pulls.select_paths(spark, tables).collect():
        cells.setdefault((r.source_id, r.report_pos), []).append((r.col_pos, r.value))
    want = {k: ",".join(_csv_field(v) for _, v in sorted(vs)) for k, vs in cells.items()}
    got = {(r.source_id, r.report_pos): r.line for r in pulls.export_csv(spark, tables).collect()}
    assert got == want


def test_run_names_use_utc_time(spark, tables):
    req = {r["request_id"]: r["file_prefix"] for r in _table(tables, "export_requests")}
    want = {
        p["pull_id"]: f"{req[p['request_id']]}rawExport_{p['requested_at'].astimezone(dt.timezone.utc).strftime('%m%d%Y%H%M%S')}.xml"
        for p in _ok_pulls(tables)
    }
    got = {r.ref: r.file_name for r in pulls.output_names(spark, tables).collect() if r.kind == "run"}
    assert got == want


def _runs(tables_dir, layout):
    """(pull row, request row, [(report_pos, record fields...)]) per ok pull of
    ``layout``, with only reports that pass the request's terms."""
    req = {r["request_id"]: r for r in _table(tables_dir, "export_requests")}
    terms = _terms(tables_dir)
    out = []
    for p in _ok_pulls(tables_dir):
        r = req.get(p["request_id"])
        if r is None or r["layout"] != layout:
            continue
        _, reps = brute.reports_of(p["pull_id"], p["body"])
        records = []
        for _, pos, rep in reps:
            nested = brute.sections_of(rep)
            if _passes(nested, terms.get(p["request_id"], [])):
                for epos, f in enumerate(brute.records_of_report(nested), 1):
                    records.append(((p["pull_id"], pos, epos), f))
        out.append((p, r, sorted(records, key=lambda x: x[0])))
    return out


def test_raw_export_per_run(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    want = {}
    for p, r, records in _runs(tables_dir, "raw"):
        columns = list(brute.columns(records))
        for key, f in brute.clean(records):
            want[key] = (columns, [f.get(c) or "" for c in columns])
    rows = pulls.raw_export(spark, tables_dir).collect()
    got = {}
    for row in rows:
        unit = ET.fromstring(row.xml).find("UNIT")
        got[(row.pull_id, row.report_pos, row.erasure_pos)] = ([e.tag for e in unit], [e.text or "" for e in unit])
    assert got == want


def test_device_export_overwrites_across_runs(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    latest = {}
    for p, r, records in _runs(tables_dir, "device"):
        for key, f in brute.clean(records):
            unit = _legacy(f)
            if unit[0] is None:
                continue
            order = (p["requested_at"], *key)
            k = (unit[0], unit[4])
            if k not in latest or order > latest[k][0]:
                latest[k] = (order, p["pull_id"], r["file_prefix"])
    got = {(row.serial_number, row.result): (row.pull_id, row.file_name) for row in pulls.device_export(spark, tables_dir).collect()}
    assert got.keys() == latest.keys()
    for k, (_, pull_id, prefix) in latest.items():
        assert got[k][0] == pull_id
        assert got[k][1].startswith(prefix) and got[k][1].endswith(f"_{k[1]}.xml")


def _outcome(p):
    if p["status"] == 200:
        return "ok" if p["body"] else "empty"
    return "empty" if p["body"] is not None and "NO REPORTS FOUND" in p["body"] else "error"


def test_pull_health_by_request(spark, tables):
    seen = {}
    for r in _table(tables, "export_pulls"):
        seen.setdefault(r["pull_id"], r)
    want = {}
    for p in seen.values():
        k = (p["request_id"], p["requested_at"].astimezone(dt.timezone.utc).date())
        n = want.setdefault(k, [0, 0, 0, 0, 0, 0])
        o = _outcome(p)
        n[0] += 1
        n[{"ok": 1, "empty": 2, "error": 3}[o]] += 1
        if o == "ok":
            reason, reps = brute.reports_of(p["pull_id"], p["body"])
            n[4] += reason is not None
            n[5] += len(reps)
    got = {
        (r.request_id, r.day): [r.n_pulls, r.n_ok, r.n_empty, r.n_error, r.n_unreadable, r.n_reports]
        for r in pulls.pull_health_by_request(spark, tables).collect()
    }
    assert got == want


def test_request_report_counts(spark, tables):
    terms = _terms(tables)
    pulls_in_order = sorted(_ok_pulls(tables), key=lambda p: (p["requested_at"], p["pull_id"]))
    seen_docs, want = {}, {}
    for p in pulls_in_order:
        _, reps = brute.reports_of(p["pull_id"], p["body"])
        earlier = set(seen_docs.get(p["request_id"], set()))
        for _, _, rep in reps:
            nested = brute.sections_of(rep)
            if not _passes(nested, terms.get(p["request_id"], [])):
                continue
            ids = [e.text for e in rep.findall("./wipe_data/description/document_id")]
            doc = ids[-1] if ids else None
            w = want.setdefault(p["request_id"], [0, 0, set(), 0])
            repeat = doc is not None and doc in earlier
            w[0] += 1
            w[1] += repeat
            if doc is not None:
                w[2].add(doc)
                seen_docs.setdefault(p["request_id"], set()).add(doc)
            if not repeat:
                w[3] += len(nested["erasures"])
    want = {k: (a, b, len(c), d) for k, (a, b, c, d) in want.items()}
    got = {r.request_id: (r.n_reports, r.n_repeats, r.n_distinct_docs, r.n_erasures) for r in pulls.request_report_counts(spark, tables).collect()}
    assert got == want


def test_csv_delivery_counts(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    req = {r["request_id"]: r for r in _table(tables_dir, "export_requests") if r["layout"] == "csv"}
    terms = _terms(tables_dir)
    want = {(i, k): [p, 0, 0, 0, 0] for i, r in req.items() for k, p in enumerate(r["column_paths"] or [], 1)}
    for p in _ok_pulls(tables_dir):
        i = p["request_id"]
        for _, _, rep in brute.reports_of(p["pull_id"], p["body"])[1] if i in req else []:
            if not _passes(brute.sections_of(rep), terms.get(i, [])):
                continue
            leaves = brute.leaves_of(rep)
            for k, path in enumerate(req[i]["column_paths"] or [], 1):
                found = [v for _, steps, _, _, _, v, _ in leaves if ".".join(steps).lower() == path.lower()]
                for at, held in enumerate((True, found, [v for v in found if v is not None], found[1:]), 1):
                    want[i, k][at] += bool(held)
    got = {(r[0], r[1]): list(r[2:]) for r in pulls.csv_delivery(spark, tables_dir).collect()}
    assert got == want and any(w[4] for w in want.values())
