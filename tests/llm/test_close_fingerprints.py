"""Fingerprints and their groups against a direct version over all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from wipeframe.llm.close_fingerprints import close_fingerprints, close_links

SCHEMA = "text string, doc_id long, print string, component long"


def direct_print(spark, rows):
    """Hashes by Spark's own function, bits counted one by one."""
    shingles = []
    for k, (text, *_) in enumerate(rows):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        ws = re.findall("[^\x20\x09-\x0d]+", low)
        shingles += [(k, " ".join(ws[i : i + 4])) for i in range(max(1, len(ws) - 3))] if ws else []
    hashes = [[] for _ in rows]
    for k, h in spark.createDataFrame(shingles, "k long, s string").select("k", F.xxhash64("s")).collect():
        hashes[k].append(h)
    return [sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in own) > len(own)) for own in hashes]


def grouped(prints):
    group = {p: p for p in prints}
    find = lambda x: x if group[x] == x else find(group[x])
    ordered = sorted(group)
    for k, a in enumerate(ordered):
        for b in ordered[k + 1 :]:
            if (a ^ b).bit_count() <= 4:
                x, y = find(a), find(b)
                group[max(x, y)] = min(x, y)
    return {p: find(p) for p in group}


def test_matches_all_pairs(spark, write_tables, invented):
    say = random.Random(3)
    long = " ".join(say.choice(["ab", "cd", "ef", "gh", "ij"]) + str(k) for k in range(3000))
    texts = [(t, i) for i, t in invented] + [(long + f" end {k}", 900 - k) for k in range(5)] + [("A b\tc\n d E", 950), ("a B  c d e", 3000), (None, None), (long, None), (long, 7)]
    rows = [(t, i, "x", 1) for t, i in texts]
    got = close_fingerprints(spark, write_tables(documents=(rows, SCHEMA))).collect()
    prints = direct_print(spark, rows)
    groups = grouped(prints)
    named = {}
    for (_, i), p in zip(texts, prints, strict=True):
        named[groups[p]] = min(named.get(groups[p], i) if i is not None else named.get(groups[p], 10**9), i if i is not None else 10**9)
    order = lambda r: tuple(-1 if x is None else x for x in r)
    wanted = sorted(((i, f"{p:016x}", named[groups[p]]) for (_, i), p in zip(texts, prints, strict=True)), key=order)
    assert sorted(map(tuple, got), key=order) == wanted
    assert len(set(prints)) > len(set(groups.values()))


@pytest.mark.parametrize("many", [1 << 15, 5])
def test_crowded_fingerprints(spark, many):
    """A made-up crowd within few bits of each other, and chains that leave it;
    a low limit sends it to the search by values in between."""
    rng = random.Random(many)
    centre = rng.getrandbits(64)
    flip = lambda p, n: p ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = {flip(centre, rng.randint(0, 5)) for _ in range(60)} | {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    last = flip(centre, 20)
    for _ in range(12):
        last = flip(last, 4)
        prints.add(last)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = [(a % (1 << 64), b % (1 << 64)) for a, b in close_links(spark.createDataFrame(signed, "print long"), many).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    group = {p: p for p in prints}
    find = lambda x: x if group[x] == x else find(group[x])
    for a, b in links:
        x, y = find(a), find(b)
        group[max(x, y)] = min(x, y)
    assert {p: find(p) for p in prints} == grouped(prints)


def test_no_documents(spark, write_tables):
    assert close_fingerprints(spark, write_tables(documents=([], SCHEMA))).count() == 0
