"""Connected components of any table of links, by repeated star contraction.

Each pass links the larger neighbours of a node to its smallest one, then its
smaller neighbours.  Chains shorten by half or more, so the number of passes
grows with the logarithm of the longest chain, and the loop ends only when
nothing changes.  Every pass is written to the checkpoint folder.

Links are two numbers each, so a pass needs far fewer tasks than the shuffles of
the texts or records they come from; the number of tasks follows that of links.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipeframe.session import staged

LINKS_PER_TASK = 1_000_000
LEAST_TASKS = 8


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` hold ``node`` and a neighbour ``other``; link each neighbour to
    the smallest of the node and its neighbours."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return edges.join(smallest, "node")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of each linked id.

    Links with a null end and links of an id to itself are left out.
    """
    known = links.where(F.col(a) != F.col(b))
    edges = staged(known.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    tasks = max(LEAST_TASKS, ceil(edges.count() / LINKS_PER_TASK))  # passes add no links
    edges = edges.coalesce(tasks)
    before = None
    while True:
        turned = edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
        large = _to_smallest(edges.unionByName(turned)).where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("low").alias("other")).coalesce(tasks).distinct().coalesce(tasks)
        small = _to_smallest(large).coalesce(tasks)
        small = small.where(F.col("other") != F.col("low")).select(F.col("other").alias("node"), F.col("low").alias("other")).unionByName(small.select("node", F.col("low").alias("other"))).distinct()
        edges = staged(small.coalesce(tasks))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("node").alias("id"), F.col("other").alias("component")).unionByName(
        edges.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct()
    )
