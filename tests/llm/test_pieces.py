"""Piece ids against the SentencePiece library, best paths against all paths,
and the exact way back to the text."""

from __future__ import annotations

import itertools
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from wipeframe.llm.pieces import Pieces, _best_path, corpus_pieces, decode, decode_texts, encode, encode_texts, read_model

SCHEMA = "doc_id long, text string"
ODD = ["  two  spaces ", "line\n\nline\ttab", "漢字と仮名" * 30, "🙂🙃" * 50, "z" * 700, " " * 90, "é" * 70]


def test_equals_library_and_comes_back(spark, write_tables, invented):
    rows = invented + [(10_000 + k, t) for k, t in enumerate(ODD)]
    coded = corpus_pieces(spark, write_tables(documents=(rows, SCHEMA)))
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    got = {r.doc_id: r for r in coded.collect()}
    assert {i: r.piece_ids for i, r in got.items()} == {i: library.encode(t or "") for i, t in rows}
    assert all(r.restored and r.n_pieces == len(r.piece_ids) for r in got.values())
    back = {r.doc_id: r.text for r in decode_texts(coded, read_model()).collect()}
    assert back == {i: t or "" for i, t in rows}


def test_best_path_against_all_paths():
    """Made-up scores of a unigram model."""
    rng = np.random.default_rng(1)
    scores = np.where(rng.random((40, 6, 4)) < 0.7, -rng.random((40, 6, 4)) * 9, -np.inf)
    scores[:, :, 0] = -rng.random((40, 6)) * 20
    scores[:, np.arange(6)[:, None] + np.arange(4) >= 6] = -np.inf
    for row, ends in zip(scores, _best_path(scores), strict=True):
        total = lambda cuts, row=row: sum(row[a, b - a - 1] if b - a <= 4 else -np.inf for a, b in itertools.pairwise([0, *cuts, 6]))
        best = max(total(c) for n in range(6) for c in itertools.combinations(range(1, 6), n))
        assert total([e for e in ends if 0 < e < 6]) == pytest.approx(best)


def test_no_documents(spark):
    assert encode_texts(spark.createDataFrame([], SCHEMA), read_model(os.environ["TOKENIZER_DIR"])).count() == 0


def test_long_runs_of_ids_take_few_bytes_a_character():
    rng = random.Random(3)
    texts = pa.array(["".join(rng.choice("abcdefgh ") for _ in range(4000)) for _ in range(500)])
    pieces = Pieces(read_model())
    ids, counts = encode(texts, pieces)
    tracemalloc.start()
    back = decode(ids, counts, pieces)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert back.cast(pa.string()).equals(texts)
    assert peak < 20 * sum(len(t) for t in texts.to_pylist())
