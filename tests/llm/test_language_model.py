"""Text scores against a plain dictionary version of the same model."""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import pytest

from wipeframe.llm.language_model import corpus_scores, text_scores

SCHEMA = "doc_id long, text string"


def direct(rows):
    tokens = {}
    for i, t in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        tokens[i] = [*re.findall("[^\x20\x09-\x0d]+", low), None]
    held = {i: crc32(str(i).encode()) % 5 == 1 for i in tokens}
    single, pairs = Counter(), Counter()
    for i, ws in tokens.items():
        if not held[i]:
            single.update(ws)
            pairs.update(zip([None, *ws], ws, strict=False))
    n, v = single.total(), len(single)
    out = {}
    for i, ws in tokens.items():
        base = score = followed = 0
        for h, w in zip([None, *ws], ws, strict=False):
            p = (single[w] + 0.5) / (n + 0.5 * (v + 1))
            m = (64, 8, 2, 0.5)[min(followed, 3)]
            base += math.log10(p)
            score += math.log10((pairs[h, w] + m * p) / (single[h] + m))
            followed = followed + 1 if pairs[h, w] else 0
        out[i] = (held[i], len(ws), sum(single[w] > 0 for w in ws), n, pytest.approx(base), pytest.approx(score))
    return out


def test_matches_direct_version(spark, write_tables, invented):
    got = corpus_scores(spark, write_tables(documents=(invented, SCHEMA))).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == direct(invented)
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_blocks_do_not_change_scores(spark, invented):
    docs = spark.createDataFrame(invented, SCHEMA)
    one, many = ({r.doc_id: pytest.approx(r.score) for r in text_scores(docs, size).collect()} for size in (1 << 24, 3000))
    assert one == many


def test_empty_table(spark):
    assert text_scores(spark.createDataFrame([], SCHEMA)).count() == 0
