"""The grade model on texts it was not fitted on."""

from __future__ import annotations

import random

from wipeframe.llm.quality import fit, graded_quality, keep, rate, rated_texts

DOCS, LABELS = "doc_id long, text string, grade int", "doc_id long, quality int, toxic int"


def made_up(n, seed=1):
    """Invented texts: toxic ones hold an insult, poor ones are full of symbols."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeilnorst") for _ in range(5)) for _ in range(300)]
    docs, labels = [], []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        kind = i % 5
        if kind == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["grumblehead", "nitwitty"]))
        if kind == 1:
            text = [w + "%%%" for w in text]
        docs.append((i, " ".join(text), 7))
        labels.append((i, int(kind != 1), int(kind == 0)))
    return docs, labels


def test_held_out_accuracy(spark, write_tables):
    docs, labels = made_up(1500)
    labels = [(i, q, t) for i, q, t in labels if i < 1000] + [(5, None, None), (1499, None, 0)]
    folder = write_tables(documents=([*docs, (9000, None, 7), (9001, "", 7)], DOCS), labels=(labels, LABELS))
    got = {r.doc_id: r for r in graded_quality(spark, folder).collect()}
    held_out = range(1000, 1500)
    assert sum(got[i].kept == (i % 5 > 1) for i in held_out) > 0.97 * len(held_out)
    assert got[9000].top_probability == got[9001].top_probability
    assert all(0 <= r.expected_grade <= 2 for r in got.values())


def test_keep_and_missing_ratings(spark):
    docs, labels = made_up(400)
    table = spark.createDataFrame(docs, DOCS)
    model = fit(rated_texts(table, spark.createDataFrame(labels, LABELS)))
    kept = keep(table, model)
    assert kept.schema == table.schema
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rate(table, model).where("kept").collect()}
    unrated = fit(rated_texts(table, spark.createDataFrame([], LABELS)))
    assert keep(table, unrated).count() == len(docs)
    assert keep(table.limit(0), model).count() == 0
