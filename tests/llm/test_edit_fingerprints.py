"""Fingerprints follow edits, and neighbours are those of the whole table."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

from pyspark.sql import functions as F

from wipeframe.llm.edit_fingerprints import close_texts, corpus_fingerprints, edited_fingerprints, fingerprints, in_id_runs, likeness

SCHEMA = "doc_id long, text string, next boolean"


def test_edited_texts_and_neighbours(spark, write_tables, invented):
    got = {r.doc_id: r for r in corpus_fingerprints(spark, write_tables(documents=([(i, t, None) for i, t in invented], SCHEMA))).collect()}
    texts = [(i, t or "") for i, t in sorted(invented)]
    prints = dict(zip([i for i, _ in texts], fingerprints([t for _, t in texts]), strict=True))
    assert len(got) == len(texts)
    for (i, text), (j, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        row = got[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == prints[i] and row.near_next == likeness(prints[i], prints[j])
        assert row.edited_fingerprint == fingerprints([edited])[0]


def test_likeness_follows_edits():
    rng = random.Random(2)
    text = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(900))
    other = "".join(rng.sample(text, len(text)))
    edit = lambda n: "".join(c for k, c in enumerate(text) if k not in set(rng.sample(range(len(text)), n)))
    same, few, more, none = fingerprints([text, edit(6), edit(200), other])
    mine = fingerprints([text])[0]
    assert same == mine
    assert likeness(mine, few) > 0.6 > likeness(mine, none) + 0.3
    assert likeness(mine, few) > likeness(mine, more)


def test_sentence_inserted_near_the_start_of_long_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abdegilnorstu") for _ in range(rng.randint(1, 9))) for _ in range(2000)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [say(10000) for _ in range(9)]
    prints = fingerprints(texts + [f"{t[:300]}{say(15)} {t[300:]}" for t in texts])
    alike = sorted(likeness(a, b) for a, b in zip(prints, prints[9:], strict=False))
    assert alike[4] > 0.6 and likeness(prints[0], prints[1]) < 0.2


def test_fingerprint_does_not_depend_on_the_other_texts(invented):
    texts = [t or "" for _, t in invented]
    assert fingerprints(texts) == [fingerprints([t])[0] for t in texts]


def test_close_texts_and_empty_table(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(500)) for _ in range(8)]
    rows = list(enumerate([*texts, texts[0][:-9] + "x", texts[3] + "yz", "", None]))
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
    assert {(r.a, r.b) for r in close_texts(edited_fingerprints(docs)).collect()} == {(0, 8), (3, 9)}
    assert edited_fingerprints(docs.limit(0)).count() == 0


def test_every_pair_of_close_texts_among_many(spark):
    """Texts that start alike fill the same bands without being close; each has a
    copy with some letters changed, and a few have many copies."""
    rng = random.Random(6)
    say = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    start = say(150)
    texts = [start + say(450) for _ in range(150)]

    def edited(text):
        at = rng.randrange(200, 580)
        return text[:at] + say(rng.randint(1, 6)) + text[at + 3 :]

    texts += [edited(t) for t in texts] + [edited(t) for t in texts[:3] for _ in range(20)]
    got = edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    prints = fingerprints(texts)
    pairs = {(a, b) for b in range(len(texts)) for a in range(b) if likeness(prints[a], prints[b]) >= 0.6}
    assert len(pairs) > 300 and {(r.a, r.b) for r in close_texts(got).collect()} == pairs
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.close_id for r in got.collect()} == dict(enumerate(group))


def test_many_texts_take_few_bytes_a_character():
    texts = ["abcdefgh" * 250 + str(k) for k in range(2000)]
    fingerprints(texts[:100])
    tracemalloc.start()
    fingerprints(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15 * sum(map(len, texts))


def test_texts_are_shuffled_compressed(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abdegilnorstu") for _ in range(rng.randint(2, 9))) for _ in range(500)]
    rows = [(k, " ".join(rng.choice(words) for _ in range(300))) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    blocks = in_id_runs(docs, spark.createDataFrame([], "id long, component long"), 3)
    size = blocks.agg(F.sum(F.length("block"))).first()[0]
    assert size < 0.6 * sum(len(t) for _, t in rows)
