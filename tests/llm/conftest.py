"""Fixtures of the text jobs' tests; see ``tests/conftest.py`` for the session."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture()
def write_tables(spark, scratch_dir):
    """Write small tables that a test builds; returns their folder."""

    def write(**tables) -> str:
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
        return scratch_dir

    return write


@pytest.fixture()
def invented():
    """Texts made up for the tests: exact copies, edited copies, shared
    passages, repeated rows, nulls, very short and very long texts."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abdegilnorstu") for _ in range(rng.randint(1, 8))) for _ in range(400)] + ["Zürich", "naïve", "語彙", "🙂"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = say(40)
    texts = [None, "", " ", "a", "ab cd", say(4), "x" * 300, "x" * 49, "x" * 50, "ab" * 200, say(3000)]
    base = [say(rng.randint(20, 200)) for _ in range(25)]
    texts += base + base[:6]
    for t in base[:12]:
        w = t.split(" ")
        for _ in range(2):
            w[rng.randrange(len(w))] = rng.choice(words)
        texts.append(" ".join(w))
    texts += [f"{say(9)} {passage} {say(7)}" for _ in range(6)] + [f"{passage}\n{passage}"]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]
