"""Fixity audit of web archives: find the records in which two replicas differ.

Pages become WARC records.  An archive file holds the records of a thousand
neighbouring page ids in order; each record has its offset and length there.
The records' SHA-256 digests are the leaves of a tree for each archive: ten
neighbouring nodes, in order of offset, are hashed into the next one, up to
the root.

Replicas with equal roots are equal.  Where roots differ, only the children of
differing nodes are compared, level by level, down to the records.

A null url or page is an empty one.  Records without a page id are not
archived.  Pages that repeat an id follow each other in order of content.
Pages have no capture time of their own; the caller may give one for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wipeframe.session import staged
from wipeframe.sources.tables import read_table

PER_ARCHIVE = 1000
FAN_OUT = 10
LEVELS = 3  # from records to the root of an archive
NO_DATE = "1970-01-01T00:00:00Z"


def warc_records(pages: DataFrame, captured: str = NO_DATE) -> DataFrame:
    """``archive, slot, page_id, record`` of each page: its bytes in a WARC file.
    A record's id is a UUID of its page id, url and content."""
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    url = F.coalesce("url", F.lit(""))
    name = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), F.md5(body), url).cast("binary"))
    uuid = F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(f">\r\nWARC-Date: {captured}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return pages.where("page_id is not null").select(
        F.floor(F.col("page_id") / PER_ARCHIVE).cast("long").alias("archive"), F.pmod("page_id", F.lit(PER_ARCHIVE)).cast("int").alias("slot"),
        "page_id", F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"),
    )


def leaves(records: DataFrame) -> DataFrame:
    """``archive, slot, offset, length, hash`` of each id's records: the bottom of
    the trees.  Only digests and lengths are shuffled."""
    digests = records.select("archive", "slot", F.length("record").cast("long").alias("length"), F.sha2("record", 256).alias("hash"))
    own = digests.groupBy("archive", "slot").agg(F.sum("length").alias("length"), F.sha2(F.concat_ws("", F.array_sort(F.collect_list("hash"))), 256).alias("hash"))
    before = Window.partitionBy("archive").orderBy("slot")  # PER_ARCHIVE rows at most
    return own.withColumn("offset", F.sum("length").over(before) - F.col("length"))


def tree(bottom: DataFrame) -> DataFrame:
    """``level, archive, node, offset, length, hash`` of every node of every archive."""
    nodes = bottom.select(F.lit(0).alias("level"), "archive", F.col("slot").alias("node"), "offset", "length", "hash")
    found = nodes
    for level in range(1, LEVELS + 1):
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))  # FAN_OUT at most
        nodes = nodes.groupBy("archive", F.expr(f"node div {FAN_OUT}").cast("int").alias("node")).agg(
            F.min("offset").alias("offset"), F.sum("length").alias("length"),
            F.sha2(F.to_json(children), 256).alias("hash"),
        ).withColumn("level", F.lit(level))
        found = found.unionByName(nodes)
    return found


def differing_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where the trees of two replicas differ, from the roots down.

    Returns ``archive, slot, offset, length, state, hash, replica_hash`` of each
    differing record: ``altered``, ``missing`` from the second or ``added`` to it.
    Offsets are those of the replica that has the record, the first if both.
    """
    replica = second.select("level", "archive", "node", *(F.col(c).alias(f"replica_{c}") for c in ("offset", "length", "hash")))
    branches = None
    for level in range(LEVELS, -1, -1):
        a, b = (x.where(F.col("level") == level).drop("level") for x in (first, replica))
        if branches is not None:
            below = branches.select("archive", F.explode(F.sequence(F.col("node") * FAN_OUT, F.col("node") * FAN_OUT + FAN_OUT - 1)).alias("node"))
            a, b = (x.join(below, ["archive", "node"], "left_semi") for x in (a, b))
        branches = a.join(b, ["archive", "node"], "full").where(~F.col("hash").eqNullSafe(F.col("replica_hash")))
    state = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("hash").isNull(), "added").otherwise("altered")
    return branches.select("archive", F.col("node").alias("slot"), F.coalesce("offset", "replica_offset").alias("offset"), F.coalesce("length", "replica_length").alias("length"), state.alias("state"), "hash", "replica_hash")


def audit(pages: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which an archive of ``pages`` and its ``replica`` differ."""
    return differing_records(*(staged(tree(leaves(warc_records(x)))) for x in (pages, replica))).withColumn("page_id", F.col("archive") * PER_ARCHIVE + F.col("slot"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pages")
