"""Where jobs keep their tables, and how they write them.

Jobs write under a shared root: the cluster's `spark.checkpoint.dir`, read
from the session. Each run takes its own fresh folder below it, so two runs
never share files and a job only ever replaces what it wrote itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and job tables.

    Uses `spark.checkpoint.dir`. A cluster session must name one (a folder
    every executor can reach); only a local-mode session that names none gets
    a private temporary folder, so later `checkpoint()` calls work too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, object store) for job tables")
        root = tempfile.mkdtemp(prefix="punctuality-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of `job` under the shared root."""
    path = f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    local = path.startswith("file:") or ("://" not in path and spark.sparkContext.master.startswith("local"))
    if local:
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under `path` (one file-system summary call)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())

