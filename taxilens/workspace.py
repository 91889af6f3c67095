"""Where jobs that publish tables put them when the caller names no location.

Published tables must live on storage every executor and the Spark driver
share. The session's ``spark.checkpoint.dir`` names such a folder on a
cluster; it is also where lineage-cutting checkpoints go. Only a local session
may leave it unset, and then uses its warehouse folder. Each call hands out a new
sub-folder, so a job never overwrites anything it did not create itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session; the warehouse folder if a local session names none."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = unnamed_root(spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir"))
    return root.rstrip("/")


def unnamed_root(master: str, warehouse: str) -> str:
    """Where a session without ``spark.checkpoint.dir`` writes: nowhere, unless it is local."""
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the Spark driver and all executors share")
    return warehouse


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: set the checkpoint dir from the session when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = f"{shared_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root for this run's outputs."""
    return f"{shared_root(spark)}/taxilens/{label}-{uuid.uuid4().hex[:12]}"


def new_table_name(label: str) -> str:
    """A catalog table name unique to this run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that are made and run in here leave no shuffle files behind.

    Else those stay on the executors' disks until the Spark driver happens to collect its
    garbage, which for a job of many rounds can be the files of all its rounds.

    A query may end while it still computes one side of a join whose other side is empty.
    Such jobs are cancelled, as they would wait for files that are gone.
    """
    name, interrupt = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "spark.job.interruptOnCancel"
    context, tag = spark.sparkContext, f"shuffles-dropped-{uuid.uuid4().hex}"
    before, interrupted = spark.conf.get(name, None), context.getLocalProperty(interrupt)
    spark.conf.set(name, "true")
    context.addJobTag(tag)
    context.setInterruptOnCancel(True)
    try:
        yield
    finally:
        context.cancelJobsWithTag(tag)
        context.removeJobTag(tag)
        context.setLocalProperty(interrupt, interrupted)
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared root and read it back.

    Used between rounds of iterative jobs: it cuts the lineage like
    ``checkpoint()``, survives lost executors, and gives the optimizer fresh
    size statistics from the written files instead of compounding estimates
    round after round.
    """
    spark = df.sparkSession
    path = new_location(spark, label)
    with shuffles_dropped(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
