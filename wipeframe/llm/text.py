"""Words and hashes of whole Arrow text columns, computed with numpy.

Texts are handled as UTF-8 bytes, a few hundred kilobytes at a time, so that
temporary arrays stay small however many rows a batch holds.  Python workers
outlive their tasks, so steps that hold megabytes give them back at their end.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from inspect import signature
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}

#: Bytes that form words when anything but white space does.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that form words of digits, letters and anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[0x41:0x5B] += np.uint64(0x20)
_PLAIN = np.arange(256, dtype=np.uint64) + np.uint64(1)


def _free_unused() -> None:
    """Return what Arrow's pool and the C library keep for later to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc has it
        trim(0)


def batch_step(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, which frees unused memory after the last batch."""

    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        _free_unused()

    return run


def group_step(work: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """``work`` for ``applyInArrow``, which frees unused memory after each group."""

    @wraps(work)
    def run(*group: tuple | pa.Table) -> pa.Table:
        out = work(*group)
        _free_unused()
        return out

    run.__signature__ = signature(work)  # Spark passes the key if there is a parameter for it
    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    known = _tables.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        known = _tables[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


class RangeHasher:
    """Hashes of any byte ranges of ``data`` from one running sum."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        values = (_LOWER if lower else _PLAIN)[data]
        values *= _powers(_BASE, len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self.sums[end] - self.sums[start]) * _powers(_INVERSE, len(self.sums))[start]
        return mix(raw + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def column(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: first row, bytes, offsets."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Every word of some rows, lower-cased (A-Z) for its hash."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(inside[1:] & (first | ~inside[:-1]))
    start = start[start < len(data)] if len(start) and start[-1] == len(data) else start
    end = np.flatnonzero(inside[:-1] & (first | ~inside[1:]))
    rows = np.searchsorted(offsets, start, "right") - 1
    return Words(rows, start, end, RangeHasher(data, lower=True)(start, end))


def runs(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``n`` consecutive words at each word, and which of these stay in one row."""
    size = max(0, len(hashes) - n + 1)
    out = hashes[:size].copy()
    for k in range(1, n):
        out = out * np.uint64(_BASE) + hashes[k : k + size]
    return mix(out), rows[:size] == rows[n - 1 : n - 1 + size]


_KINDS = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}


def packed(schema: str, rows: list[tuple]) -> pa.Table:
    """A table of ``schema`` from rows; values beyond its columns are left out."""
    fields = [c.split() for c in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.table({n: pa.array(v, _KINDS[t]) for (n, t), v in zip(fields, columns, strict=False)})
