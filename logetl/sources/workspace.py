"""Where jobs keep checkpoints and written datasets.

They must live on storage that every executor and a restarted driver can
reach. The jobs use the folder the cluster names in ``spark.checkpoint.dir``;
without that setting they use a folder of their own in the SQL warehouse, which
is shared storage as well.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/logetl/{name}-{uuid.uuid4().hex[:12]}"


def is_folder(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` is a folder in the file system that holds it; None if nothing is there."""
    context = spark.sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(context._jsc.hadoopConfiguration())
    return store.getFileStatus(found).isDirectory() if store.exists(found) else None


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, where lost executors don't matter."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def held_twice(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept on the disks of two executors, so that one of them may be lost.

    For steps within a job, of which many hold few rows. Unlike a checkpoint in
    the shared folder, this writes no small file for each partition; on some
    file systems an executor starts a process of its own for every file.
    """
    return df.localCheckpoint(storageLevel=StorageLevel.DISK_ONLY_2)
