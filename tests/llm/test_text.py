"""Steps over text columns leave little memory behind in the process that ran them."""

from __future__ import annotations

import io
import multiprocessing
import random
from pathlib import Path

import pyarrow as pa
import pytest
from wipeframe.llm import near_duplicates, repeats


def held_mb():
    status = Path("/proc/self/status").read_text()
    return int(status.split("RssAnon:")[1].split()[0]) / 1024


def mb_left_by(step):
    """Run in a process of its own, over 8 MB of made-up words."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abdegilnorstu") for _ in range(rng.randint(2, 9))) for _ in range(5000)]
    ids = pa.array(range(2500), pa.int64())
    table = pa.table({"doc_id": ids, "text": [" ".join(rng.choices(words, k=500)) for _ in range(2500)]})
    del words
    before = held_mb()
    if step == "sketches":
        with pa.ipc.new_stream(stream := io.BytesIO(), table.schema) as writer:
            writer.write_table(table)
        stream.seek(0)
        rows = sum(b.num_rows for b in near_duplicates._sketch(iter(pa.ipc.open_stream(stream))))
        del writer, stream
    else:
        rows = repeats._requests(8)((pa.scalar(0),), table).num_rows
    return rows, held_mb() - before


@pytest.mark.parametrize(("step", "rows"), [("sketches", 2500), ("passages", 8)])
def test_memory_is_given_back(step, rows):
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        made, left = pool.apply(mb_left_by, (step,))
    assert made == rows
    assert left < 12
