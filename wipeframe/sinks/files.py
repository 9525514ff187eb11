"""Writers for rendered exports and stores.

Spark's writers choose their own part-file names; the per-device layout
needs one file per serial and result under a given name.  Those are written
from the executors with write-then-rename, so a retried task replaces its
own file and a reader never sees half a file.  Their folder is a URI that
``pyarrow`` can open on every executor (``s3://``, ``hdfs://``, ``file://``) or
the path of a shared mount; part-file outputs and tables go through Spark's
writers and accept any Hadoop path.
"""

from __future__ import annotations

import os
import re
import sys
import time
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The partition writer runs inside Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CURRENT = "_CURRENT"


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if re.match(r"\w+:", path) else os.path.abspath(path))


def _write_partition(out_dir: str, name_col: str, text_col: str):
    def run(rows):
        files, root = _folder(out_dir)
        for row in rows:
            name = row[name_col]
            if name in ("", ".", "..") or "/" in name or "\\" in name:
                raise ValueError(f"file name leaves the output folder: {name!r}")
            tmp = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
            with files.open_output_stream(tmp) as f:
                f.write(row[text_col].encode("utf-8"))
            files.move(tmp, f"{root}/{name}")

    return run


def write_named_files(df: DataFrame, out_dir: str, name_col: str = "file_name", text_col: str = "xml") -> None:
    """One UTF-8 file per row, named by ``name_col``, inside ``out_dir``.

    Names must be unique (the per-device overwrite guarantees it for units);
    a name that would leave ``out_dir`` fails the task.
    """
    files, root = _folder(out_dir)
    files.create_dir(root)
    df.select(name_col, text_col).foreachPartition(_write_partition(out_dir, name_col, text_col))


def write_raw_runs(raw: DataFrame, out_dir: str) -> None:
    """One raw file per export run: its records' documents in record order,
    joined by a newline.  A run is one response, so it is bounded."""
    runs = raw.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("report_pos", "erasure_pos", "xml"))).alias("d"))
    text = runs.select("file_name", F.array_join(F.transform("d", lambda x: x["xml"]), "\n").alias("xml"))
    write_named_files(text, out_dir)


def write_text_parts(df: DataFrame, text_col: str, out_path: str, partition_by: list[str] | None = None) -> None:
    """Text part files, one value of ``text_col`` per record (a new folder)."""
    writer = df.select(*(partition_by or []), text_col).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(out_path)


def _with_headers(batches):
    """Sorted lines with the header before each request's first one."""
    last, nth = None, 0
    for batch in batches:
        rows = []
        for request_id, header, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows += [(request_id, header)] if request_id != last else []
            rows += [(request_id, line)] if line is not None else []
            last = request_id
        ids, lines = zip(*rows, strict=True) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(range(nth, nth + len(rows)), pa.int64()), pa.array(lines, pa.string())], names=["request_id", "nth", "line"])
        nth += len(rows)


def write_csv(lines: DataFrame, headers: DataFrame, out_path: str) -> None:
    """CSV output per request: a folder per ``request_id`` with the lines in pull
    and report order.

    A request is split over as many part files as its lines need.  Each starts
    with the header, so every file can be read on its own; a request without
    lines has a file with the header alone.
    """
    order = ["request_id", "pull_id", "report_pos"]
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("pull_id", "string"), ("report_pos", "int"), ("line", "string"))]
    rows = lines.select(*order, "line").unionByName(headers.select("request_id", *nothing)).join(headers, "request_id")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("request_id", "header", "line")
    numbered = rows.mapInArrow(_with_headers, "request_id long, nth long, line string").sortWithinPartitions("request_id", "nth")
    numbered.select("request_id", "line").write.mode("errorifexists").partitionBy("request_id").text(out_path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def replace_table(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new version under ``base`` and make it current.

    The version is complete before a new pointer file naming it appears
    (written under a temporary name, then renamed), so readers see the old
    or the new table, never a mix.  Nothing is deleted: older versions and
    pointers stay until the owner of ``base`` removes them.
    """
    spark = df.sparkSession
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex}"
    version = f"{base.rstrip('/')}/v={stamp}"
    df.write.mode("errorifexists").parquet(version)
    fs, base_path = _fs(spark, base)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(base_path, f".{CURRENT}.{stamp}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(base_path, f"{CURRENT}.{stamp}")):
        raise OSError(f"could not publish version {version}")
    return version


def is_published(spark: SparkSession, base: str) -> bool:
    """Whether ``replace_table`` has published a version under ``base``."""
    fs, base_path = _fs(spark, base)
    return fs.exists(base_path) and any(st.getPath().getName().startswith(f"{CURRENT}.") for st in fs.listStatus(base_path))


def read_table(spark: SparkSession, base: str) -> DataFrame:
    """The current (newest published) version of a table written by
    ``replace_table``."""
    fs, base_path = _fs(spark, base)
    jvm = spark.sparkContext._jvm
    pointers = sorted(
        st.getPath().getName() for st in fs.listStatus(base_path) if st.getPath().getName().startswith(f"{CURRENT}.")
    )
    if not pointers:
        raise FileNotFoundError(f"no published version under {base}")
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(base_path, pointers[-1]))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    version = reader.readLine()
    reader.close()
    return spark.read.parquet(version)
