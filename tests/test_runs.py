"""Export runs write what the jobs compute, and stop or quarantine on bad input."""

from __future__ import annotations

import csv
import io
import os
import xml.etree.ElementTree as ET

import pytest

from wipeframe.plans import analytics, devices, pulls, runs
from wipeframe.sinks import files
from wipeframe.sources import tables


def test_raw_run_files(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/sf0.1"
    runs.run_raw_export(spark, tables_dir, scratch_dir, permissive=True)
    expected = {}
    for r in pulls.raw_export(spark, tables_dir).collect():
        expected.setdefault(r.file_name, []).append((r.report_pos, r.erasure_pos, r.xml))
    written = sorted(os.listdir(f"{scratch_dir}/files"))
    assert written == sorted(expected)
    for name, docs in expected.items():
        with open(f"{scratch_dir}/files/{name}", encoding="utf-8") as f:
            assert f.read() == "\n".join(x for _, _, x in sorted(docs))
    raw = {r.request_id for r in tables.requests(spark, tables_dir).where("layout = 'raw'").collect()}
    errors = {r.pull_id for r in pulls.triage_responses(spark, tables_dir).where("outcome = 'error'").collect() if r.request_id in raw}
    rejects = spark.read.parquet(f"{scratch_dir}/rejects").collect()
    assert {r.source_id for r in rejects if r.reason == "error_response"} == errors


def test_device_run_files_read_back(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/sf0.1"
    runs.run_device_export(spark, tables_dir, scratch_dir, permissive=True)
    rows = {r.file_name: r for r in pulls.device_export(spark, tables_dir).collect()}
    assert sorted(os.listdir(f"{scratch_dir}/files")) == sorted(rows)
    for name, r in rows.items():
        unit = ET.parse(f"{scratch_dir}/files/{name}").getroot().find("UNIT")
        assert (unit.find("SERIAL_NUMBER").text or "") == r.serial_number
        assert unit.find("RESULT").text == r.result


def test_strict_run_stops_on_error_responses(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/sf0.1"
    if runs._problems(spark, tables_dir, "csv").limit(1).count() == 0:
        pytest.skip("no error responses for csv requests in these tables")
    with pytest.raises(runs.ExportError):
        runs.run_csv_export(spark, tables_dir, scratch_dir)


def test_csv_run_has_header_first(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/sf0.01"
    runs.run_csv_export(spark, tables_dir, scratch_dir, permissive=True)
    headers = {r.request_id: r.header for r in pulls.csv_headers(spark, tables_dir).collect()}
    for request_id, header in headers.items():
        assert all(p.startswith(f"{header}\n") for p in _csv_parts(f"{scratch_dir}/csv", request_id))


def _csv_parts(out_dir, request_id):
    folder = f"{out_dir}/request_id={request_id}"
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(f"{folder}/{name}", encoding="utf-8", newline="") as f:
                yield f.read()


def test_large_request_has_several_files(spark, scratch_dir):
    """Made-up lines: each file can be read alone, and together they are in order."""
    lines = [(7, f"p{k // 50:03}", k % 50, f"{k},\"a\nb\"") for k in range(2000)] + [(8, "p", 1, "x")]
    df = spark.createDataFrame(lines, "request_id long, pull_id string, report_pos int, line string")
    headers = spark.createDataFrame([(7, "n,text"), (8, "h"), (9, "none")], "request_id long, header string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files.write_csv(df, headers, f"{scratch_dir}/csv")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = list(_csv_parts(f"{scratch_dir}/csv", 7))
    assert len(parts) > 2
    rows = [list(csv.reader(io.StringIO(p, newline=""))) for p in parts]
    assert all(r[0] == ["n", "text"] for r in rows)
    assert [x for r in rows for x in r[1:]] == [[str(k), "a\nb"] for k in range(2000)]
    assert list(_csv_parts(f"{scratch_dir}/csv", 8)) == ["h\nx\n"] and list(_csv_parts(f"{scratch_dir}/csv", 9)) == ["none\n"]


def test_lines_without_search(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/sf0.01"
    runs.run_csv_export(spark, tables_dir, scratch_dir, permissive=True, search=False)
    lines = pulls.export_csv(spark, tables_dir).collect()
    headers = {r.request_id: r.header for r in pulls.csv_headers(spark, tables_dir).collect()}
    for request_id, header in headers.items():
        own = [r.line for r in sorted(lines) if r.request_id == request_id]
        written = "".join(p.removeprefix(f"{header}\n") for p in _csv_parts(f"{scratch_dir}/csv", request_id))
        assert written == "".join(f"{x}\n" for x in own)


def test_named_files_stay_inside(spark, scratch_dir):
    # Made-up file name that tries to leave the output folder.
    df = spark.createDataFrame([("../escape.xml", "<a/>")], "file_name string, xml string")
    with pytest.raises(Exception):
        files.write_named_files(df, scratch_dir)
    assert not os.path.exists(os.path.join(os.path.dirname(scratch_dir), "escape.xml"))


def test_store_replaced_atomically(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/sf0.01"
    base = f"{scratch_dir}/store"
    first = runs.run_unit_store_merge(spark, tables_dir, base)
    second = runs.run_unit_store_merge(spark, tables_dir, base)
    assert first != second
    current = files.read_table(spark, base)
    again = spark.read.parquet(first)
    assert {tuple(r) for r in current.collect()} == {tuple(r) for r in again.collect()}


def test_landed_run_files(spark, odd_dir, scratch_dir):
    with pytest.raises(runs.ExportError):
        runs.run_landed_export(spark, odd_dir, scratch_dir)
    runs.run_landed_export(spark, odd_dir, scratch_dir, permissive=True)
    documents = [r.xml for r in analytics.export_raw_xml(spark, odd_dir).collect()]
    written = ""
    for name in sorted(os.listdir(f"{scratch_dir}/raw")):
        if name.startswith("part-"):
            with open(f"{scratch_dir}/raw/{name}", encoding="utf-8", newline="") as f:
                written += f.read()
    assert documents and all(f"{x}\n" in written for x in documents)
    assert len(written) == sum(len(x) + 1 for x in documents)
    units = {r.file_name: r.xml for r in devices.export_device_xml(spark, odd_dir).collect()}
    assert sorted(os.listdir(f"{scratch_dir}/files")) == sorted(units)
    for name, xml in units.items():
        with open(f"{scratch_dir}/files/{name}", encoding="utf-8", newline="") as f:
            assert f.read() == xml
    unreadable = {r.source_id for r in pulls.rejected_documents(spark, odd_dir).collect()}
    rejects = {r.source_id for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()}
    assert rejects and rejects <= unreadable
    assert spark.read.parquet(f"{scratch_dir}/unit_rejects").count() == devices.device_unit_rejects(spark, odd_dir).count()


def test_store_keeps_units_of_earlier_merges(spark, data_root, small_dir, scratch_dir):
    base = f"{scratch_dir}/store"
    runs.run_unit_store_merge(spark, f"{data_root}/sf0.01", base)
    runs.run_unit_store_merge(spark, small_dir, base)
    stored = {(r.serial_number, r.result) for r in files.read_table(spark, base).collect()}
    for tables_dir in (f"{data_root}/sf0.01", small_dir):
        units = {(r.serial_number, r.result) for r in devices.last_units(spark, tables_dir).collect()}
        assert units and units <= stored
