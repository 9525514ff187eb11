"""Tokens of sections against a direct allocation, character by character."""

from __future__ import annotations

import os
from collections import Counter

import tiktoken

from wipeframe.llm.token_counts import SPLIT, VOCABULARY, line_tokens, read_ranks

SCHEMA = "doc_id long, text string, section int"


def direct(text, encoding):
    lines = text.splitlines(keepends=True) if text else [""]
    owner = [k for k, line in enumerate(lines) for _ in line]
    of_byte = [c for c, char in enumerate(text) for _ in char.encode()]
    counts, at = Counter(), 0
    for token in encoding.encode_ordinary(text):
        size = len(encoding.decode_single_token_bytes(token))
        chars = sorted({c for c in of_byte[at : at + size]})
        held = Counter(owner[c] for c in chars)
        counts[min(held, key=lambda k: (-held[k], k))] += 1
        at += size
    return [(k, len(line), counts[k]) for k, line in enumerate(lines)]


def test_matches_direct_allocation(spark, write_tables, invented):
    rows = [(i, t, 1) for i, t in invented] + [(9001, "one\n\n\ntwo \n  three\n", 1), (9002, "\n\n\n\n", 1), (9003, "ab\n  cd", 1)]
    got = line_tokens(spark, write_tables(documents=(rows, SCHEMA))).collect()
    encoding = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), special_tokens={})
    for i, text, _ in rows:
        mine = sorted((r.section, r.end - r.start, r.n_tokens) for r in got if r.doc_id == i)
        assert mine == direct(text or "", encoding), text
    assert any(r.n_crossing for r in got)
