"""Flattening jobs against the direct re-statement of the rules."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from pyspark.sql import functions as F
from wipeframe.plans import cleaning, flattening
from wipeframe.sources import documents


def _docs(tables_dir):
    t = pq.read_table(f"{tables_dir}/landed_exports.parquet", columns=["file_path", "content"]).to_pylist()
    return [(r["file_path"], r["content"]) for r in t]


def _as_records(df):
    return {(r.source_id, r.report_pos, r.erasure_pos): dict(r.fields) for r in df.collect()}


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_scan_reports_matches(spark, tables):
    got = {(r.source_id, r.report_pos): (r.document_id, r.n_erasures, r.n_disks) for r in flattening.scan_reports(spark, tables).collect()}
    want = {}
    for sid, text in _docs(tables):
        _, reps = brute.reports_of(sid, text)
        for _, pos, rep in reps:
            ids = [e.text for e in rep.findall("./wipe_data/description/document_id")]
            nested = brute.sections_of(rep)
            want[(sid, pos)] = (ids[-1] if ids else None, len(nested["erasures"]), len(nested["disks"]))
    assert got == want


def test_records_match(spark, tables):
    got = _as_records(flattening.attach_disk(spark, tables))
    want = dict(brute.all_records(_docs(tables)))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_record_key_order_matches(spark, small_dir):
    df = flattening.attach_disk(spark, small_dir).select("source_id", "report_pos", "erasure_pos", F.map_keys("fields").alias("keys"))
    got = {(r.source_id, r.report_pos, r.erasure_pos): list(r.keys) for r in df.collect()}
    want = {k: list(f.keys()) for k, f in brute.all_records(_docs(small_dir))}
    assert got == want


def test_clean_records_match(spark, tables):
    got = _as_records(cleaning.truncate_fields(spark, tables))
    want = dict(brute.clean(brute.all_records(_docs(tables))))
    assert got == want


def test_dedupe_is_idempotent(spark, odd_dir):
    from wipeframe.operators import records as rec

    once = rec.distinct_records(flattening.attach_disk(spark, odd_dir))
    twice = rec.distinct_records(once)
    assert _as_records(once) == _as_records(twice)


def test_widen_columns_match(spark, tables):
    df = flattening.widen_records(spark, tables)
    got = {r.key: r.col_pos for r in df.select("key", "col_pos").distinct().collect()}
    assert got == brute.columns(brute.all_records(_docs(tables)))


def test_resolve_collisions_match(spark, tables):
    got = {
        (r.source_id, r.report_pos, r.section, r.item_pos, r.key): (r.value, r.first_pos)
        for r in flattening.resolve_collisions(spark, tables).collect()
    }
    want = {}
    for sid, text in _docs(tables):
        _, reps = brute.reports_of(sid, text)
        for _, pos, rep in reps:
            for (sec, item, key), v in brute.sections_of(rep)["resolved"].items():
                want[(sid, pos, sec, item, key)] = v
    assert got == want


def test_shred_and_rename_match(spark, odd_dir):
    shred = {(r.source_id, r.report_pos, r.leaf_pos): (r.tag_path, list(r.name_path), r.value) for r in flattening.shred_leaves(spark, odd_dir).collect()}
    names = {(r.source_id, r.report_pos, r.leaf_pos): r.path for r in flattening.normalize_names(spark, odd_dir).collect()}
    want_shred, want_names = {}, {}
    for sid, text in _docs(odd_dir):
        _, reps = brute.reports_of(sid, text)
        for _, pos, rep in reps:
            for leaf_pos, path, tags, nms, _, value, _ in brute.leaves_of(rep):
                want_shred[(sid, pos, leaf_pos)] = (".".join(tags), nms, value)
                want_names[(sid, pos, leaf_pos)] = ".".join(path)
    assert shred == want_shred
    assert names == want_names


def _nested(tables_dir):
    for sid, text in _docs(tables_dir):
        for _, pos, rep in brute.reports_of(sid, text)[1]:
            yield (sid, pos), brute.sections_of(rep)


def test_split_sections_match(spark, tables):
    got = {(r.source_id, r.report_pos, r.leaf_pos): tuple(r[3:]) for r in flattening.split_sections(spark, tables).collect()}
    assert got == {(*at, leaf): (sec, item, key, value) for at, n in _nested(tables) for leaf, sec, item, key, value in n["kept"]}


def test_nested_reports_match(spark, tables):
    columns = ["description", "hardware", "software", "user_data", "erasures", "disks"]
    got = {(r.source_id, r.report_pos): [r[c] for c in columns] for r in flattening.nest_reports(spark, tables).select("source_id", "report_pos", *columns).collect()}
    assert got == {at: [n[c] for c in columns] for at, n in _nested(tables)}


def test_exploded_erasures_and_context_match(spark, tables):
    own, context = {}, {}
    for at, n in _nested(tables):
        for k, erasure in enumerate(n["erasures"], 1):
            own[*at, k] = erasure
            context[*at, k] = erasure | n["description"] | n["hardware"] | n["software"] | n["user_data"]
    assert _as_records(flattening.explode_erasures(spark, tables)) == own
    assert _as_records(flattening.attach_context(spark, tables)) == context


def test_distinct_and_identified_records_match(spark, tables):
    records = brute.all_records(_docs(tables))
    assert _as_records(cleaning.dedupe_records(spark, tables)) == dict(brute.distinct(records))
    assert _as_records(cleaning.require_document_id(spark, tables)) == {k: f for k, f in records if f.get("description.document_id") is not None}


def test_serials_and_results_match(spark, tables):
    records = dict(brute.all_records(_docs(tables)))
    serials = {tuple(r[:3]): (r.raw_serial, r.serial) for r in cleaning.strip_serial_prefix(spark, tables).collect()}
    raw = {k: f.get("erasure.target.serial") for k, f in records.items()}
    assert serials == {k: (v, v and v.replace("IMEI:", "")) for k, v in raw.items()}
    results = {tuple(r[:3]): (r.state, r.result) for r in cleaning.result_flag(spark, tables).collect()}
    states = {k: f.get("erasure.state") for k, f in records.items()}
    assert results == {k: (v, "Pass" if v == "Successful" else "Fail") for k, v in states.items()}


def test_large_documents_are_parsed_a_few_at_a_time():
    # Made up for the test: 40 documents of 200 kB, a null, an empty and a broken one.
    large = [f"<r><report><n>{i}</n><t>{'x' * 200_000}</t></report><report/></r>" for i in range(40)]
    texts = [None, "", *large[:20], "<r>", *large[20:]]
    batch = pa.RecordBatch.from_pydict({"source_id": [str(i) for i in range(len(texts))], "content": texts})
    parts = list(documents._parse_batches("content")(iter([batch, batch.slice(0, 0)])))
    assert max(p.nbytes for p in parts) < 2_000_000
    rows = [r for p in parts for r in p.to_pylist()]
    want = []
    for i, text in enumerate(texts):
        reject, reports = documents.parse_document(text)
        want += [(str(i), None, reject, [])] if reject else [(str(i), pos, None, values) for pos, (_, _, _, values, _) in enumerate(reports, 1)]
    assert [(r["source_id"], r["report_pos"], r["reject"], [n["value"] for n in r["nodes"] or []]) for r in rows] == want
