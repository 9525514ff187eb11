"""Session settings the jobs rely on: the shared checkpoint folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep state (streaming
checkpoints, merged stores) write below the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session may have none; it gets a
private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new private one if a local session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not current and not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="wipeframe-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def staged(df):
    """``df`` written once to the checkpoint folder and read back.

    Used where a job reads the same expensive intermediate twice (a column
    list first, then the rows): reading the checkpoint is far cheaper than
    parsing and flattening the documents again, and it cuts the lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
