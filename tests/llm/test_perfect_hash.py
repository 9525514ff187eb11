"""Every key has a slot of its own, and no slot is left over."""

from __future__ import annotations

import numpy as np
import pytest

from wipeframe.llm.perfect_hash import PerfectHash


@pytest.mark.parametrize("size", [0, 1, 2, 63, 64, 65, 50_000])
def test_slots(size):
    keys = np.random.default_rng(size).choice(2**32, size, replace=False).astype(np.uint32)
    function = PerfectHash.of(keys)
    assert sorted(function(keys)) == list(range(size))
    copy = PerfectHash(function.sizes, function.words)
    others = np.arange(1000, dtype=np.uint32)
    assert (copy(keys) == function(keys)).all() and (copy(others) < max(size, 1)).all()
    assert size < 1000 or 64 * len(function.words) < 6 * size
