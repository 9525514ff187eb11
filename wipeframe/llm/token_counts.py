"""Token counts of each section of a text, from one encoding of the whole text.

A tokenizer may join characters across a section boundary, so sections encoded
on their own count differently from the text that a model sees.  Here the whole
text is encoded once; the byte span of each token is mapped to characters and
joined to the sections' spans.

The rule for a token that crosses a boundary: it counts for the section that
holds most of its characters, and for the earlier one on a tie.  The counts of
a text's sections therefore add up to the length of its encoding.

Sections are lines with their line ends.  A null or empty text has one section
without tokens.  Repeated rows are counted each on their own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from wipeframe.llm import corpus
from wipeframe.llm.text import column, slices

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECTIONS = "doc_id long, section int, start long, end long, n_tokens long, n_crossing long"


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def share_out(first: np.ndarray, last: np.ndarray, sections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token by the rule above, and which tokens cross a
    boundary.  Tokens span characters ``first`` to ``last`` (exclusive);
    ``sections`` holds the sections' starts and the end of the text."""
    low = np.searchsorted(sections[1:-1], first, "right")
    high = np.searchsorted(sections[1:-1], np.maximum(last - 1, first), "right")
    crossing = high > low
    for k in np.flatnonzero(crossing):
        inside = np.arange(low[k], high[k] + 1)
        held = np.minimum(last[k], sections[inside + 1]) - np.maximum(first[k], sections[inside])
        low[k] = inside[np.argmax(held)]
    return low, crossing


def section_tokens(docs: DataFrame, ranks: dict[bytes, int], split: str = SPLIT) -> DataFrame:
    """``doc_id, section, start, end, n_tokens, n_crossing`` for each line of
    each text; ``start`` and ``end`` count characters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("sections", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        widths = np.zeros(max(ranks.values()) + 1, np.int64)
        widths[list(ranks.values())] = [len(token) for token in ranks]
        for batch in batches:
            data, offsets = column(batch["text"])
            for row, some, at in slices(data, offsets):
                parts = []
                for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                    text = some[a:b]
                    chars = np.append(0, np.cumsum((text & 0xC0) != 0x80))
                    ends = np.cumsum(widths[encoding.encode_ordinary(text.tobytes().decode())]) if b > a else np.zeros(0, np.int64)
                    lines = np.flatnonzero(text[:-1] == 0x0A) + 1
                    sections = np.concatenate([[0], chars[lines], chars[-1:]])
                    own, crossing = share_out(chars[np.append(0, ends[:-1])] if len(ends) else ends, chars[ends], sections)
                    size = len(sections) - 1
                    parts.append((np.full(size, k), np.arange(size), sections[:-1], sections[1:], np.bincount(own, minlength=size), np.bincount(own[crossing], minlength=size)))
                docs, nth, *rest = map(np.concatenate, zip(*parts, strict=True))
                columns = [batch["doc_id"].take(pa.array(docs + row)), pa.array(nth.astype(np.int32)), *(pa.array(x.astype(np.int64)) for x in rest)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in SECTIONS.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(count, SECTIONS)


def line_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document, as a model's tokenizer sees it."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return section_tokens(corpus.documents(spark, tables_dir), read_ranks(os.path.join(folder, VOCABULARY)))
