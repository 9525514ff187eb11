"""Each stage of the corpus pipeline on rows made up for it: what it keeps, what
goes, and odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cut string, kept boolean"


def say(rng, n):
    return " ".join("".join(rng.choice("abdegilnorstu") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture()
def stage(spark, write_tables):
    def run(name, texts, **tables):
        rows = [(i, t, "en", "web", len(t or ""), "x", None) for i, t in texts]
        folder = write_tables(**({"benchmark": ([], "item_id string, text string"), "labels": ([], "doc_id long, quality int, toxic int")} | tables))
        result = dict(corpus_pipeline.STAGES)[name](spark, spark.createDataFrame(rows, SCHEMA), folder)
        if name != "pieces":
            assert result.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        return sorted(result.collect(), key=lambda r: (r.doc_id is None, r.doc_id))

    return run


def test_quality_drops_bad_texts(stage):
    rng = random.Random(1)
    good, bad = [[say(rng, 20) for _ in range(40)] for _ in range(2)]
    words = [rng.sample(" ".join(x).split(), 60) for x in (good, bad)]
    texts = [(2 * k + side, " ".join(rng.choices(words[side], k=40))) for k in range(150) for side in (0, 1)]
    labels = [(i, 1 - i % 2, i % 2) for i, _ in texts if i < 200]
    kept = {r.doc_id for r in stage("quality", texts, labels=(labels, "doc_id long, quality int, toxic int"))}
    held_out = [i for i, _ in texts if i >= 200]
    assert sum((i in kept) == (i % 2 == 0) for i in held_out) >= 0.95 * len(held_out)


def test_near_copies_leave_one(stage):
    rng = random.Random(2)
    text = say(rng, 100)
    texts = [(5, text), (3, f"{text} more"), (4, text), (9, say(rng, 100)), (7, None), (8, ""), (6, None)]
    assert [r.doc_id for r in stage("near-copies", texts)] == [3, 6, 7, 8, 9]


def test_repeats_are_cut(stage):
    rng = random.Random(3)
    passage, own = say(rng, 30), say(rng, 8)
    rows = stage("repeats", [(1, f"{own} {passage}"), (2, f"É {passage}!"), (3, passage), (4, None), (2, f"É {passage}!")])
    assert [(r.doc_id, r.text, r.n_chars) for r in rows] == [(1, f"{own} {passage}", len(own) + len(passage) + 1), (2, "É!", 2), (2, "É!", 2), (4, None, 0)]


def test_benchmark_passages_go(stage):
    rng = random.Random(4)
    item = say(rng, 30)
    texts = [(1, f"{say(rng, 9)} {' '.join(item.split()[5:20])} {say(rng, 9)}"), (2, say(rng, 40)), (3, None), (2, "again")]
    assert [r.doc_id for r in stage("benchmark", texts, benchmark=([("q1", item), ("q2", None)], "item_id string, text string"))] == [2, 2, 3]


def test_pieces_of_every_text(stage):
    rows = stage("pieces", [(1, "One two."), (2, None), (3, ""), (1, "One two.")])
    assert [(r.doc_id, len(r.piece_ids) > 0) for r in rows] == [(1, True), (1, True), (2, False), (3, False)]


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES if n != "quality"])
def test_no_documents(stage, name):
    assert stage(name, []) == []
