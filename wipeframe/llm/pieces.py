"""SentencePiece encoding and decoding of whole text columns in numpy.

A text is cut before its spaces into units that no piece can cross.  Each
distinct unit of a few megabytes of text is encoded once, and units of equal
length advance together: the hashes of all their substrings are looked up in
the sorted hashes of the model's pieces, which gives the score of every
possible piece at once.

* For a unigram model the best path is found position by position; vectorised
  maxima over the pieces ending there store the backpointers.
* A BPE model is defined by its merges, and the best path is in general not
  what it encodes to.  There the vectorised maximum picks each unit's best
  merge (the leftmost on ties) until none is left.

Characters without a piece become byte pieces.  Encoding equals that of the
SentencePiece library for models without a normalisation table; decoding
returns the text exactly, except that U+2581, which stands for a space inside
pieces, becomes a space.  Null texts count as empty and have no pieces.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from wipeframe.llm import corpus
from wipeframe.llm.text import RangeHasher, batch_step, column, mix, slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
TEXT_BYTES = 3 << 20
#: Piece ids that are turned into text at once.
ID_RUN = 1 << 16
#: Longer units are merged one by one.
LONG_UNIT = 64
_CELLS = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NORMAL, _BYTE = 1, 6


class Pieces:
    """The pieces of a model file's content, ready for lookup."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not proto.trainer_spec.byte_fallback:
            raise ValueError("only models with byte pieces, a leading space and no normalisation are supported")
        self.merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        normal = [(p.piece, k, p.score) for k, p in enumerate(proto.pieces) if p.type == _NORMAL]
        if any(SPACE in p.lstrip(SPACE) for p, _, _ in normal):
            raise ValueError("a piece crosses from one word to the next")
        self.ids = {p: (k, score) for p, k, score in normal}
        self.longest = max(len(p) for p, _, _ in normal)
        keys = np.array([_hash_codes(np.array([[ord(c) for c in p]], np.uint64))(len(p))[0, 0] for p, _, _ in normal])
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array([k for _, k, _ in normal], np.int32)[order]
        self.scores = np.array([s for _, _, s in normal])[order]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[keys >> np.uint64(42)] = True
        self.byte_ids = np.zeros(256, np.int32)
        self.bytes = [b""] * len(proto.pieces)
        for k, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = k
                self.bytes[k] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == _NORMAL:
                self.bytes[k] = p.piece.replace(SPACE, " ").encode()
        self.widths = np.array([len(b) for b in self.bytes])
        self.starts = np.cumsum(self.widths) - self.widths
        self.all_bytes = np.frombuffer(b"".join(self.bytes), np.uint8)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id (-1 without a piece) and score (minus infinity) of each substring hash."""
        ids, scores = np.full(keys.shape, -1, np.int32), np.full(keys.shape, -np.inf)
        maybe = np.nonzero(self.filter[keys >> np.uint64(42)])
        some = keys[maybe]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        found = self.keys[at] == some
        maybe = tuple(m[found] for m in maybe)
        ids[maybe], scores[maybe] = self.key_ids[at[found]], self.scores[at[found]]
        return ids, scores


def _hash_codes(codes: np.ndarray):
    """For each row of code points, the hashes of all its runs of some width."""
    size = codes.shape[1]
    powers = np.cumprod(np.append(np.uint64(1), np.full(size, _BASE)), dtype=np.uint64)
    sums = np.zeros((len(codes), size + 1), np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers[:size], axis=1, out=sums[:, 1:])
    back = np.array([_inverse(n) for n in range(size)])
    return lambda width: mix((sums[:, width:] - sums[:, :-width]) * back[: size - width + 1] + np.uint64(width))


@cache
def _inverse(n: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), -n, 1 << 64))


def _best_path(scores: np.ndarray) -> np.ndarray:
    """Where the piece that begins at each character ends (0: none begins), for
    the path with the largest sum.  ``scores[row, start, length - 1]``."""
    rows, size, longest = scores.shape
    unknown = np.min(scores, initial=0.0, where=np.isfinite(scores)) - 10
    best, back = np.full((rows, size + 1), -np.inf), np.zeros((rows, size + 1), np.int64)
    best[:, 0] = 0
    for end in range(1, size + 1):
        widths = np.arange(1, min(end, longest) + 1)
        step = scores[:, end - widths, widths - 1]
        step[:, 0] = np.where(np.isfinite(step[:, 0]), step[:, 0], unknown)
        sums = best[:, end - widths] + step
        back[:, end] = end - widths[np.argmax(sums, axis=1)]
        best[:, end] = sums.max(axis=1)
    ends, at, row = np.zeros((rows, size), np.int64), np.full(rows, size), np.arange(rows)
    while (at > 0).any():
        row, at = row[at > 0], at[at > 0]
        start = back[row, at]
        ends[row, start] = at
        at = start
    return ends


def _merge(scores: np.ndarray) -> np.ndarray:
    """As ``_best_path``, for the pieces left when each unit's best merge is made
    again and again."""
    rows, size, longest = scores.shape
    ends = np.tile(np.arange(1, size + 1), (rows, 1))
    ends = np.append(ends, np.zeros((rows, 1), np.int64), axis=1)
    live, start = np.arange(rows), np.arange(size)
    while len(live):
        own = ends[live]
        after = np.take_along_axis(own, own[:, :-1], axis=1)
        width = after - start
        possible = (own[:, :-1] > 0) & (after > 0) & (width <= longest)
        gain = np.where(possible, scores[live[:, None], start, np.where(possible, width, 1) - 1], -np.inf)
        best = np.argmax(gain, axis=1)
        row = np.flatnonzero(gain[np.arange(len(live)), best] > -np.inf)
        live, best = live[row], best[row]
        ends[live, own[row, best]] = 0
        ends[live, best] = after[row, best]
    return ends[:, :-1]


def _merge_long(text: str, pieces: Pieces) -> list[str]:
    """One long unit, its merges kept in order of score and place."""
    after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
    ends = list(range(1, len(text) + 1))
    heap: list[tuple[float, int, int, int]] = []

    def offer(start: int) -> None:
        middle = after[start]
        if start >= 0 and middle < len(text) and ends[middle] - start <= pieces.longest:
            found = pieces.ids.get(text[start : ends[middle]])
            if found:
                heapq.heappush(heap, (-found[1], start, middle, ends[middle]))

    for start in range(len(text)):
        offer(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or after[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], after[start] = end, -1, end
        if end < len(text):
            before[end] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    out, at = [], 0
    while at < len(text):
        out.append(text[at : ends[at]])
        at = ends[at]
    return out


def encode_units(units: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all units one after another, and how many each has."""
    sizes = np.array([len(u) for u in units], np.int64)
    owners, places, ids = [], [], []
    for size in np.unique(sizes):
        group = np.flatnonzero(sizes == size)
        if size > LONG_UNIT and pieces.merges:
            for k in group:
                found = [(p, pieces.ids.get(p)) for p in _merge_long(units[k], pieces)]
                coded = [x for p, f in found for x in ([f[0]] if f else pieces.byte_ids[list(p.encode())])]
                owners.append(np.full(len(coded), k))
                places.append(np.arange(len(coded)))
                ids.append(np.array(coded, np.int32))
            continue
        longest = min(int(size), pieces.longest)
        for k in range(0, len(group), max(1, _CELLS // (int(size) * longest))):
            some = group[k : k + max(1, _CELLS // (int(size) * longest))]
            codes = np.frombuffer("".join(units[u] for u in some).encode("utf-32-le"), np.uint32).reshape(-1, size)
            hashes = _hash_codes(codes.astype(np.uint64))
            keys = np.zeros((len(some), size, longest), np.uint64)
            for width in range(1, longest + 1):
                keys[:, : size - width + 1, width - 1] = hashes(width)
            found, scores = pieces.look_up(keys)
            ends = (_merge if pieces.merges else _best_path)(scores)
            row, start = np.nonzero(ends)
            coded = found[row, start, ends[row, start] - start - 1]
            none = np.flatnonzero(coded < 0)
            owners.append(some[row])
            places.append(start * 4)
            ids.append(coded)
            for nth in range(4 if len(none) else 0):
                more, value = _utf8(codes[row[none], start[none]], nth)
                if nth == 0:
                    coded[none] = pieces.byte_ids[value]
                else:
                    owners.append(some[row[none]][more])
                    places.append(start[none][more] * 4 + nth)
                    ids.append(pieces.byte_ids[value[more]])
    if not owners:
        return np.zeros(0, np.int32), sizes
    owner, place, coded = map(np.concatenate, (owners, places, ids))
    order = np.lexsort((place, owner))
    return coded[order], np.bincount(owner, minlength=len(units))


def _utf8(codes: np.ndarray, nth: int) -> tuple[np.ndarray, np.ndarray]:
    """Which characters have an ``nth`` UTF-8 byte, and its value."""
    codes = codes.astype(np.int64)
    size = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
    bits = codes >> np.maximum(6 * (size - 1 - nth), 0)
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size]
    return size > nth, np.where(nth == 0, bits | lead, 0x80 | bits & 0x3F)


def encode(texts: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all texts one after another, and how many each has."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
    filled = pc.not_equal(texts, "")
    data, offsets = column(pc.if_else(filled, pc.binary_join_element_wise("", texts, " "), texts))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    space = data == 0x20
    start = np.flatnonzero(first[:-1] | space & ~np.append(False, space[:-1]))
    end = np.append(start[1:], len(data))
    hashes = np.concatenate([RangeHasher(data[a:b])(start[x:y] - a, end[x:y] - a) for a, b, x, y in _pieces_of(start, end)]) if len(start) else np.zeros(0, np.uint64)
    _, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    units = [raw[a:b].decode().replace(" ", SPACE) for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]
    coded, counts = encode_units(units, pieces)
    begins = np.cumsum(counts) - counts
    rows = np.searchsorted(offsets, start, "right") - 1
    return coded[_spread(begins[which], counts[which])], np.bincount(rows, counts[which], minlength=len(texts)).astype(np.int64)


def _pieces_of(start: np.ndarray, end: np.ndarray, size: int = 1 << 18) -> Iterator[tuple[int, int, int, int]]:
    """Runs of units of about ``size`` bytes: first and last byte, first and last unit."""
    x = 0
    while x < len(start):
        y = max(x + 1, int(np.searchsorted(end, start[x] + size, "right")))
        yield int(start[x]), int(end[y - 1]), x, y
        x = y


def _spread(start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``start``."""
    return np.repeat(start - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def decode(ids: np.ndarray, counts: np.ndarray, pieces: Pieces) -> pa.Array:
    """The texts of rows of piece ids."""
    widths = pieces.widths[ids]
    runs = (slice(k, k + ID_RUN) for k in range(0, max(1, len(ids)), ID_RUN))
    data = np.concatenate([pieces.all_bytes[_spread(pieces.starts[ids[r]], widths[r])] for r in runs])
    ends = np.append(0, np.cumsum(widths))[np.append(0, np.cumsum(counts))]
    filled = np.diff(ends) > 0
    keep = np.ones(len(data), bool)
    keep[ends[:-1][filled]] = False  # the leading space that encoding adds
    offsets = np.append(0, np.cumsum(np.diff(ends) - filled))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])])


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_pieces, piece_ids, restored`` of each text; ``restored`` says
    that decoding the ids gave back the text."""

    @batch_step
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            data, offsets = column(batch["text"])
            for row, _, at in slices(data, offsets, TEXT_BYTES):
                docs, texts = (batch[c].slice(row, len(at) - 1) for c in ("doc_id", "text"))
                ids, counts = encode(texts, pieces)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids))
                whole = pc.replace_substring(texts.fill_null(""), SPACE, " ").cast(pa.large_string()).cast(pa.large_binary())
                yield pa.RecordBatch.from_arrays([docs, pa.array(counts), lists, pc.equal(decode(ids, counts, pieces), whole)], names=["doc_id", "n_pieces", "piece_ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_pieces long, piece_ids array<int>, restored boolean")


def decode_texts(coded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, text`` of rows with ``piece_ids``."""

    @batch_step
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            lists = batch["piece_ids"]
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64)
            texts = decode(lists.flatten().to_numpy(zero_copy_only=False), counts, pieces)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts.cast(pa.large_string()).cast(pa.string())], names=["doc_id", "text"])

    return coded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, text string")


def read_model(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def corpus_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as the piece ids that a model reads."""
    return encode_texts(corpus.documents(spark, tables_dir), read_model(tokenizer_dir))
