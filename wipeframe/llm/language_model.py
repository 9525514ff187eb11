"""Log-probabilities of whole texts under a backoff model of word pairs.

The model is a weighted automaton.  Each word is a state; every pair of words
seen in training is an arc, and a failure arc leads to the state without
history, where any word may follow.  With ``c`` the training counts and ``P``
the add-half probability of a single word, the arc for ``w`` after ``h`` has
the smoothed weight ``(c(h,w) + m P(w)) / (c(h) + m)``; the failure arc weighs
``m / (c(h) + m)``.  The traversal also carries how many arcs in a row it has
followed: the longer that run, the smaller ``m``, so copied passages are
followed closely and chance pairs are not.  For every history the weights sum
to one.

A text is scored in one pass from left to right, its end included.  A null
text counts as empty and has only its end; an unknown word has count 0.

The automaton is never gathered in one place: each block of texts asks for the
counts of its distinct words and pairs and builds the part it will walk.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.llm import corpus
from wipeframe.llm.text import NON_SPACE, column, mix, packed, slices, words

BLOCK_BYTES = 16 << 20
END = np.uint64(0x5851F42D4C957F2D)
#: Weight of the single-word model after 0, 1, 2 and more arcs in a row.
CAUTION = np.array([64.0, 8.0, 2.0, 0.5])

REQUEST = "range int, block int, words binary, word_counts binary, pairs binary, pair_counts binary"
ANSWER = "block int, range int, word_counts binary, pair_counts binary, tokens long, types long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Block:
    """The token sequence of a block's texts, each closed by its end."""

    def __init__(self, table: pa.Table):
        self.docs = table["doc_id"].to_numpy()
        self.held_out = np.array([crc32(str(d).encode()) % 5 == 1 for d in self.docs.tolist()], bool)
        data, offsets = column(table["text"])
        found = [(row, words(some, at, NON_SPACE)) for row, some, at in slices(data, offsets)]
        rows = np.concatenate([w.row + row for row, w in found]) if found else np.zeros(0, np.int64)
        self.tokens = np.full(len(rows) + len(self.docs), END)
        if found:
            self.tokens[np.arange(len(rows)) + rows] = np.concatenate([w.hash for _, w in found])
        self.sizes = np.bincount(rows, minlength=len(self.docs)) + 1
        self.row = np.repeat(np.arange(len(self.docs)), self.sizes)
        before = np.append(END, self.tokens[:-1])  # a text begins as if after an end
        self.pairs = mix(before * np.uint64(0xD1342543DE82EF95) + self.tokens)
        self.before = before


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(np.int64)


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their weights."""
    order = np.argsort(keys)
    ordered = keys[order]
    at = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, np.int64)
    return ordered[at], np.add.reduceat(weights[order].astype(np.int64), at) if len(at) else at


def _requests(ranges: int):
    def send(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        block, rows = Block(texts), []
        training = ~block.held_out[block.row]
        parts = [_counted(keys, training) for keys in (block.tokens, block.pairs)]
        cuts = [_cuts(keys, ranges) for keys, _ in parts]
        for k in range(ranges):
            cells = [x[c[k] : c[k + 1]].tobytes() for pair, c in zip(parts, cuts, strict=True) for x in (pair[0], pair[1].astype(np.uint32))]
            if any(cells):
                rows.append((k, key[0].as_py(), *cells))
        return packed(REQUEST, rows)

    return send


def _count(key: tuple[pa.Scalar, ...], requests: pa.Table) -> pa.Table:
    """Corpus counts of each block's words and pairs, in the order it sent them."""
    rows = requests.to_pylist()
    answers, totals = [], (0, 0)
    for name in ("word", "pair"):
        keys = np.frombuffer(b"".join(r[f"{name}s"] for r in rows), np.uint64)
        counts = np.frombuffer(b"".join(r[f"{name}_counts"] for r in rows), np.uint32)
        distinct, total = _counted(keys, counts)
        if name == "word":
            totals = int(total.sum()), int(np.count_nonzero(total))
        answers.append([total[np.searchsorted(distinct, np.frombuffer(r[f"{name}s"], np.uint64))].tobytes() for r in rows])
    out = [(r["block"], key[0].as_py(), *cells) for r, *cells in zip(rows, *answers, strict=True)]
    return packed(ANSWER, [(*row, *(totals if k == 0 else (0, 0))) for k, row in enumerate(out)])


def _score(key: tuple[pa.Scalar, ...], texts: pa.Table, answers: pa.Table) -> pa.Table:
    if not texts.num_rows:
        return packed(SCORES, [])
    block = Block(texts)
    rows = sorted(answers.to_pylist(), key=lambda r: r["range"])
    all_tokens, all_types = rows[0]["all_tokens"], rows[0]["all_types"]

    def counts(keys: np.ndarray, name: str) -> np.ndarray:
        """In the order of the distinct keys, as they were sent."""
        return np.frombuffer(b"".join(r[name] for r in rows), np.int64)

    known = np.unique(block.tokens)
    word_counts = counts(known, "word_counts")
    alone = word_counts[np.searchsorted(known, block.tokens)]
    history = word_counts[np.searchsorted(known, block.before)] if END in block.tokens else alone
    pairs = np.unique(block.pairs)
    together = counts(pairs, "pair_counts")[np.searchsorted(pairs, block.pairs)]

    place = np.arange(len(together))
    starts = np.cumsum(block.sizes) - block.sizes
    failed = np.where(together == 0, place, -1)
    last = np.maximum.accumulate(np.maximum(failed, np.repeat(starts - 1, block.sizes)))
    followed = np.append(0, (place - last)[:-1])
    followed[starts] = 0
    caution = CAUTION[np.minimum(followed, len(CAUTION) - 1)]

    single = (alone + 0.5) / (all_tokens + 0.5 * (all_types + 1))
    chosen = (together + caution * single) / (history + caution)
    total = lambda x: np.add.reduceat(x, starts)
    size = len(block.docs)
    columns = [block.docs, block.held_out, block.sizes, total((alone > 0).astype(np.int64)), np.full(size, all_tokens), total(np.log10(single)), total(np.log10(chosen))]
    return pa.table([pa.array(c) for c in columns], names=[f.split()[0] for f in SCORES.split(", ")])


def text_scores(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text under the model of the texts that are not held out.

    A fifth of the documents, those whose id as text has CRC-32 1 modulo 5, is
    held out.  Returns ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score`` (single words only) and ``score``, both as log10.
    """
    blocks = corpus.block_count(docs, block_bytes)
    texts = corpus.in_blocks(docs, blocks)
    requests = texts.groupBy("block").applyInArrow(_requests(blocks), REQUEST)
    answers = requests.groupBy("range").applyInArrow(_count, ANSWER).repartition(blocks, "block")
    totals = answers.agg(F.sum("tokens").alias("all_tokens"), F.sum("types").alias("all_types"))  # one row
    answers = answers.join(F.broadcast(totals))
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score, SCORES)


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model learnt from the rest of the corpus."""
    return text_scores(corpus.documents(spark, tables_dir))
