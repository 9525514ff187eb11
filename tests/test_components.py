"""Connected components against direct search, long chains included."""

from __future__ import annotations

import random

from wipeframe.operators.components import connected_components


def direct(links):
    lowest = {}
    find = lambda x: x if lowest.setdefault(x, x) == x else find(lowest[x])
    for a, b in links:
        a, b = find(a), find(b)
        lowest[max(a, b)] = min(a, b)
    return {x: find(x) for x in lowest}


def test_chain_and_random_links(spark):
    rng = random.Random(3)
    chain = list(range(1000, 1400))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:], strict=False)) + [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    links = [(a, b) for a, b in links if a != b]
    got = connected_components(spark.createDataFrame([*links, *links[:9], (5000, 5000), (None, 4)], "x long, y long"), "x", "y")
    rows = got.collect()
    assert {r.id: r.component for r in rows} == direct(links)
    assert len(rows) == len({r.id for r in rows})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string"), "x", "y").count() == 0
