"""Aligned tokens against a direct version with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from wipeframe.llm.token_alignment import MODEL, VOCABULARY, aligned_tokens, read_ranks, token_alignment
from wipeframe.llm.token_counts import VOCABULARY as RANKS
from wipeframe.llm.token_counts import read_ranks as read_rank_file

SCHEMA = "text string, n_a long, doc_id long, nth string"


def direct(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, MODEL))
    ranks = read_rank_file(os.path.join(folder, RANKS))
    token = {k: t for t, k in ranks.items()}
    piece = lambda k: bytes([int(b.id_to_piece(k)[1:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    found, held = [], Counter()
    for text, *_ in rows:
        whole = f" {text or ''}".encode()
        parts = [(token[k], k) for k in a.encode(f" {text or ''}", add_special_tokens=False).ids], [(piece(k), k) for k in b.encode(text or "")]
        groups = []
        if text and all(b"".join(t for t, _ in p) == whole for p in parts):
            own, at = ([], []), [0, 0]
            left = [list(p) for p in parts]
            while left[0] or left[1]:
                side = 0 if at[0] <= at[1] and left[0] else 1
                data, k = left[side].pop(0)
                own[side].append(k)
                at[side] += len(data)
                if at[0] == at[1]:
                    groups.append(own)
                    own = ([], [])
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        held.update(set(links))
        found.append((groups, links))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    out = []
    for groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        sums = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links))
        out.append((*sums, hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return out


def odd_texts(invented):
    """Texts made up for the test."""
    texts = [t for _, t in invented]
    texts += ["a  b   c", " lead", "trail ", "trail  ", "\n\n x\n  y \n", "tab\t x", "a  b à la", "one  two", "it's they'll <|endoftext|> <s> x", "has ▁ mark", "\x00 \x1c x", "漢字 かな 🙂🙂", "x" * 20000, "ab c" * 3, "12345678901234567890", "é ﬁ ½"]
    return [(t, 1, k, "") for k, t in enumerate(texts)]


def test_matches_libraries(spark, write_tables, invented):
    rows = odd_texts(invented)
    got = sorted(token_alignment(spark, write_tables(documents=(rows, SCHEMA))).collect())
    for row, wanted, (text, *_) in zip(got, direct(rows), rows, strict=True):
        assert tuple(row[1:]) == wanted, repr(text)[:200]


def test_small_tables_and_repeated_rows(spark, invented):
    """Counts sent in many parts, with the same rows twice."""
    rows = odd_texts(invented)[:30] * 2
    folder = os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, name), "rb").read() for name in (VOCABULARY, MODEL)]
    got = aligned_tokens(spark.createDataFrame(rows, SCHEMA), *files, table_pairs=500).collect()
    assert sorted(tuple(r) for r in got) == sorted((k, *w) for (_, _, k, _), w in zip(rows, direct(rows), strict=True))
    assert aligned_tokens(spark.createDataFrame([], SCHEMA), *files).count() == 0
    assert aligned_tokens(spark.createDataFrame([(None, 1, None, "")], SCHEMA), *files).collect()[0][1:] == (0, 0, 0, 0, 0, 0, "")


def test_vocabulary_files_agree():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY), "rb") as file:
        assert read_ranks(file.read()) == read_rank_file(os.path.join(folder, RANKS))
