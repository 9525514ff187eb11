"""Removal of repeated passages against a direct search of every string."""

from __future__ import annotations

import hashlib

from wipeframe.llm.repeats import remove_repeats, repeated_passages, without_repeats

SCHEMA = "doc_id long, text string"


def direct(rows):
    first, out = {}, {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - 49):
            s = t[p : p + 50]
            first[s] = min(first.get(s, i), i)
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_matches_direct_search(spark, write_tables, invented):
    folder = write_tables(documents=(invented, SCHEMA))
    got = {r[0]: tuple(r[1:]) for r in repeated_passages(spark, folder).collect()}
    assert got == direct(invented)
    assert sum(v[1] > 0 for v in got.values()) > 15


def test_many_small_blocks(spark, invented):
    got = remove_repeats(spark.createDataFrame(invented, SCHEMA), block_bytes=2000).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == direct(invented)


def test_texts_without_repeats(spark, invented):
    """Rows keep their columns, whatever their names, and the bytes that stay."""
    rows = [(i, t, f"r{i}", i) for i, t in invented] + [(1, "k" * 60, "a", 1), (1, "k" * 60, "b", 2), (9000, f"{'k' * 60} é", "c", 3), (9001, "k" * 60, "d", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a b` string, row long")
    left = without_repeats(docs, block_bytes=2000)
    assert left.columns == docs.columns
    got = {r[2]: r for r in left.collect()}
    expected = direct(invented)
    for i, text in invented:
        if i != 1 and (expected[i][1] == 0 or f"r{i}" in got):
            kept = got[f"r{i}"].text
            assert kept == text if expected[i][1] == 0 else len(kept.encode()) <= expected[i][0] - expected[i][1]
            assert not (kept or "").isascii() or hashlib.sha256((kept or "").encode()).hexdigest() == expected[i][3]
        elif i != 1:
            assert expected[i][1] > 0.9 * expected[i][0]
    assert got["a"].text == got["b"].text == "k" * 60 and got["c"].text == " é" and "d" not in got


def test_empty_table_and_extra_columns(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "k" * 60, 5, 7), (1, "k" * 60, 5, 7), (2, "k" * 60, 5, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int, range int")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 0), (1, 0), (2, 60)]
