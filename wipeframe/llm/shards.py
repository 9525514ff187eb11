"""Shards laid out along a Hilbert curve through the documents' metadata.

Source, language and size are each cut into ranges of about equal numbers of
documents.  The cells of that grid are visited along a Hilbert curve, whose
neighbours are neighbours in every dimension, and the ordered documents are
cut into runs.  Each shard then covers a small region of the grid, so a filter
on any of the dimensions can skip whole shards by their ranges.

The law of the layout is ``rows``: shard sizes differ by one document at most.
Equal texts with equal metadata lie side by side.  A null text counts as empty,
null metadata sorts first, and repeated rows are placed one after another.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wipeframe.llm import corpus
from wipeframe.session import staged

SHARDS = 16
CELL_BITS = 6
_PARTITION = 33  # monotonically_increasing_id keeps the partition above this bit


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (rows x dimensions)."""
    axes = [c.copy() for c in cells.T.astype(np.int64)]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ turn) >> level) & 1
    return index


def _number(text: Column, shared: int) -> Column:
    """The seven bytes after the first ``shared`` ones, as a number in their order."""
    code = F.hex(F.substring(text.cast("binary"), shared + 1, 7))
    return F.conv(F.rpad(code, 14, "0"), 16, 10).cast("long")


def curve_column(docs: DataFrame, dimensions: list[str], bits: int = CELL_BITS) -> Column:
    """The Hilbert position of each row over text or number columns of ``docs``."""
    texts = [c for c, kind in docs.dtypes if c in dimensions and kind == "string"]
    numbers = {c: F.col(c).cast("double") for c in dimensions}
    if texts:
        ends = docs.agg(*(f(c).alias(f"{n}_{c}") for c in texts for n, f in (("low", F.min), ("high", F.max)))).first()
        for c in texts:
            low, high = ((ends[f"{n}_{c}"] or "").encode() for n in ("low", "high"))
            shared = next((k for k, (x, y) in enumerate(zip(low, high, strict=False)) if x != y), min(len(low), len(high)))
            numbers[c] = _number(F.col(c), shared).cast("double")
    steps = F.array(*(F.lit(k / (1 << bits)) for k in range(1, 1 << bits)))
    found = docs.agg(*(F.percentile_approx(numbers[c], steps, 10_000).alias(c) for c in dimensions)).first()
    cuts = [np.array(found[c] or [], float) for c in dimensions]

    @F.pandas_udf("long")
    def position(*columns: pd.Series) -> pd.Series:
        cells = [np.where(c.isna(), 0, np.searchsorted(x, c.fillna(0).to_numpy(float), "right")) for x, c in zip(cuts, columns, strict=True)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return position(*(numbers[c] for c in dimensions))


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their gapless position ``rank`` in the given order, and the
    number of all rows as ``total``; no task sees more than its share."""
    placed = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", _PARTITION)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))  # one row per partition
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    starts = sizes.select("part", before.alias("before"), F.sum("size").over(Window.partitionBy(F.lit(0))).alias("total"))
    within = F.col("place").bitwiseAND((1 << _PARTITION) - 1)
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", F.col("before") + within).drop("part", "before", "place")


def shard_layout(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard, curve`` of each document."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "source", "lang")
    curved = rows.withColumn("curve", curve_column(rows, ["source", "lang", "size"])).drop("source", "lang")
    shard = F.expr(f"rank * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ranked(curved, "curve", "text_crc32", "doc_id").withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("rank") - first).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def write_shards(docs: DataFrame, layout: DataFrame, path: str) -> None:
    """Write ``docs`` as one folder per shard, in slot order; fails if ``path`` exists."""
    placed = docs.join(layout.select("doc_id", "shard", "slot"), "doc_id")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_ranges(docs: DataFrame, layout: DataFrame) -> DataFrame:
    """The smallest and largest source, language and size in each shard, by
    which a reader picks the shards that a filter can match."""
    placed = docs.select("doc_id", "source", "lang").join(layout.select("doc_id", "shard", "size"), "doc_id")
    return placed.groupBy("shard").agg(*(f(c).alias(f"{n}_{c}") for c in ("source", "lang", "size") for n, f in (("min", F.min), ("max", F.max))))


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_layout(corpus.documents(spark, tables_dir))
