"""Folders for the tables a job writes.

Jobs write into the cluster's shared checkpoint folder, the one named by
``spark.checkpoint.dir``.  Every run takes a fresh, uniquely named folder
below it, so concurrent runs never touch each other's files.  A session that
has no checkpoint folder can only fall back to a local temporary folder when
it runs in local mode; on a cluster that would place files on one machine
only, so it is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was committed: Spark writes ``_SUCCESS`` last."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
