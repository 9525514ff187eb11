"""Near-copy groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

from wipeframe.llm.near_duplicates import near_duplicate_groups, near_duplicates

SCHEMA = "doc_id long, text string"


def direct(rows):
    sets = {}
    for i, t in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        ws = re.findall("[^\x20\x09-\x0d]+", low)
        sets[i] = {tuple(ws[k : k + 5]) for k in range(max(1, len(ws) - 4))} if ws else set()
    group = {i: i for i in sets}
    find = lambda x: x if group[x] == x else find(group[x])
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                group[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def test_matches_all_pairs(spark, write_tables, invented):
    got = near_duplicates(spark, write_tables(documents=(invented, SCHEMA))).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == direct(invented)
    assert sum(not r.kept for r in got) > 10


def test_chain_of_edits_stays_one_group(spark):
    """Each made-up text is close to the next only, so most links miss the smallest id."""
    rng = random.Random(5)
    text = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    rows = []
    for i in rng.sample(range(500), 60):
        text = text[4:] + [f"w{rng.randrange(10**6)}" for _ in range(4)]
        rows.append((i, " ".join(text)))
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == direct(rows)
    assert len({r.component_id for r in got}) == 1


def test_no_documents_and_no_words(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    got = near_duplicate_groups(spark.createDataFrame([(1, None), (2, ""), (3, " \n")], SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]
