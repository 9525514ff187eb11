"""The Hilbert curve and the layout of shards."""

from __future__ import annotations

from zlib import crc32

import numpy as np

from wipeframe.llm.shards import curve_shards, hilbert_index, shard_layout, shard_ranges, write_shards

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, rank int, total int"


def test_curve_steps_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_layout(spark, write_tables, invented, scratch_dir):
    rows = [(i, t, None if i % 11 == 0 else f"src{i % 7}", ["en", "de"][i % 2], i, 1, 1) for i, t in invented]
    docs = (rows, SCHEMA)
    got = curve_shards(spark, write_tables(documents=docs)).collect()
    texts = dict(invented)
    assert sorted(r.doc_id for r in got) == sorted(texts)
    assert all((r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 1, crc32((texts[r.doc_id] or "").encode())) for r in got)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(16)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_files_and_ranges(spark, invented, scratch_dir):
    docs = spark.createDataFrame([(i, t, f"src{i % 7}", "en", i, 1, 1) for i, t in invented], SCHEMA)
    layout = shard_layout(docs, shards=4)
    write_shards(docs, layout, f"{scratch_dir}/shards")
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted((r.doc_id, r.text) for r in back.select("doc_id", "text").collect()) == sorted(invented)
    ranges = shard_ranges(docs, layout).collect()
    assert len(ranges) == 4 and all(r.min_size <= r.max_size for r in ranges)


def test_no_documents(spark):
    assert shard_layout(spark.createDataFrame([], SCHEMA)).count() == 0
