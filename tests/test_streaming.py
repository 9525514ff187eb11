"""Incremental jobs: restarts add nothing, new files add only their rows,
and the result equals the per-file batch computation."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from wipeframe.streaming import jobs


def _land(src_dir, landing, part, rows):
    table = pq.read_table(f"{src_dir}/landed_exports.parquet")
    os.makedirs(landing, exist_ok=True)
    pq.write_table(table.slice(rows[0], rows[1] - rows[0]), f"{landing}/part-{part}.parquet")
    return table.schema


def test_incremental_export_restarts(spark, small_dir, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    n = pq.read_metadata(f"{small_dir}/landed_exports.parquet").num_rows
    _land(small_dir, landing, 0, (0, n // 2))
    schema = spark.read.parquet(f"{small_dir}/landed_exports.parquet").schema

    def run():
        jobs.incremental_export_stream(spark, landing, out, schema).awaitTermination()
        return {tuple(r) for r in jobs._read_batches(spark, f"{out}/records", jobs.RAW_SCHEMA).collect()}

    first = run()
    assert run() == first
    _land(small_dir, landing, 1, (n // 2, n))
    second = run()
    assert first < second
    whole = {tuple(r) for r in jobs.incremental_export(spark, small_dir).collect()}
    assert second == whole
    added = {r[0] for r in second - first}
    assert added.isdisjoint({r[0] for r in first})


def test_streaming_counts_independent_of_batching(spark, small_dir, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/counts"
    n = pq.read_metadata(f"{small_dir}/landed_exports.parquet").num_rows
    schema = spark.read.parquet(f"{small_dir}/landed_exports.parquet").schema
    for i, start in enumerate(range(0, n, 7)):
        _land(small_dir, landing, i, (start, min(n, start + 7)))
    jobs.erasure_counts_stream(spark, landing, out, schema, files_per_batch=2).awaitTermination()
    assert len(jobs._batch_paths(spark, f"{out}/counts")) > 1
    got = {tuple(r) for r in jobs.current_counts(spark, out).collect()}
    assert got == {tuple(r) for r in jobs.streaming_erasure_counts(spark, small_dir).collect()}


def _land_in_pieces(tables_dir, landing, size, order="ascending"):
    n = pq.read_metadata(f"{tables_dir}/landed_exports.parquet").num_rows
    table = pq.read_table(f"{tables_dir}/landed_exports.parquet").sort_by([("landed_at", order)])
    os.makedirs(landing, exist_ok=True)
    for i, start in enumerate(range(0, n, size)):
        path = f"{landing}/part-{i:04d}.parquet"
        pq.write_table(table.slice(start, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files are read in this order


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_first_copies_independent_of_batching(spark, odd_dir, scratch_dir, order):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/first"
    n = pq.read_metadata(f"{odd_dir}/landed_exports.parquet").num_rows
    _land_in_pieces(odd_dir, landing, -(-n // 4), order)
    schema = spark.read.parquet(f"{odd_dir}/landed_exports.parquet").schema
    jobs.dedupe_documents_stream(spark, landing, out, schema, files_per_batch=1).awaitTermination()
    assert len(jobs._batch_paths(spark, f"{out}/emitted")) == 4
    got = sorted(map(str, jobs.first_copies(spark, out).collect()))
    assert got == sorted(map(str, jobs.streaming_dedupe_documents(spark, odd_dir).collect()))


def test_unit_upsert_independent_of_batching(spark, small_dir, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    _land_in_pieces(small_dir, landing, 6)
    schema = spark.read.parquet(f"{small_dir}/landed_exports.parquet").schema
    store = f"{small_dir}/device_units.parquet"
    jobs.unit_upsert_stream(spark, landing, store, out, schema, files_per_batch=2).awaitTermination()
    assert len(jobs._batch_paths(spark, f"{out}/versions")) > 1
    cols = ["unit_file", "written_at", "serial_number", "result", "timestamp", "status", "model_name", "capacity"]
    got = {tuple(r) for r in spark.read.parquet(jobs._latest_version(spark, out)).select(*cols).collect()}
    want = {tuple(r) for r in jobs.streaming_unit_upsert(spark, small_dir).collect()}
    assert got == want
