"""Benchmark passages against a direct search of every window."""

from __future__ import annotations

import hashlib
import re

from wipeframe.llm.benchmark_matches import benchmark_contamination, contamination, item_terms, phrase_matches, positional_index

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def direct(docs, items):
    out = {}
    for i, t in docs:
        ws, hit, names, near = split(t), set(), set(), set()
        for name, text in items:
            item = split(text)
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if item else set()
            for p in range(len(ws) - n + 1):
                if tuple(ws[p : p + n]) in windows:
                    hit |= set(range(p, p + n))
                    names.add(str(name))
            around = [set(ws[max(0, p - 1) : p + 2]) for p in range(len(ws) + 1)]
            if any(all(w in around[p + k] for k, w in enumerate(window)) for window in windows for p in range(len(ws) - n + 2)):
                near.add(str(name))
        out[i] = (len(ws), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit), len(near))
    return out


def test_matches_direct_search(spark, write_tables, invented):
    texts = [t for _, t in invented if t and 15 < len(t.split()) < 300]
    items = [(k, " ".join(t.split()[3:22])) for k, t in enumerate(texts[::3])] + [(900, "ab, CD!"), (901, None), (902, ""), (0, " ".join(texts[0].split()[3:22]))]
    docs = [*invented, (7000, "Ab. cd"), (7001, "x " + texts[0].upper()), (7002, "1 2 3")]
    folder = write_tables(documents=(docs, "doc_id long, text string"), benchmark=(items, "item_id long, text string"))
    got = benchmark_contamination(spark, folder).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == direct(docs, items)
    assert sum(r.contaminated for r in got) > 10


def test_proximity(spark):
    """Two words of the made-up passage stand in each other's place."""
    item = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so one two four three five six seven eight nine ten"), (2, "ten one")], "doc_id long, text string")
    terms = item_terms(item)
    postings = positional_index(docs, terms).where("term is not null")
    assert phrase_matches(postings, terms).count() == 0
    assert {r.doc_id for r in phrase_matches(postings, terms, slack=1).collect()} == {1}


def test_proximity_bridges_an_inserted_word(spark):
    """The made-up passage has a word in it that no benchmark item holds."""
    item = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "one two three four five NEW six seven eight nine ten"), (2, "one two three four five A B C six seven eight nine ten")], "doc_id long, text string")
    got = {r.doc_id: (r.contaminated, r.n_near_items) for r in contamination(docs, item).collect()}
    assert got == {1: (False, 1), 2: (False, 0)}


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert contamination(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a b")], items)).count() == 0
    got = contamination(spark.createDataFrame([(1, "a b")], docs), spark.createDataFrame([], items)).collect()
    assert [(r.n_words, r.contaminated) for r in got] == [(2, False)]
