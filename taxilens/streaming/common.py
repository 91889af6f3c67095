"""Streaming sources, idempotent sinks and a runner.

Exactly-once results come from two pieces: the query's checkpoint (source
offsets and aggregation state) and sinks that are idempotent per micro-batch.
A micro-batch that is re-run after a stop carries the same ``batch_id`` and
the same rows, so each sink here replaces what that batch wrote instead of
adding to it:

* :func:`write_batch_partition` overwrites the folder ``batch_id=<id>`` of an
  append-only table;
* :func:`upsert_partitions` replaces, by key, the rows of the partitions a batch
  touches (rows emitted by a stateful aggregation in update mode carry the
  group's full current value, so replacing is correct and repeatable);
* :func:`write_snapshot` stores a complete-mode result as the snapshot of that
  batch; readers take the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from taxilens.sources.warehouse import dataset_exists
from taxilens.workspace import materialize


def as_file_pattern(path: str) -> str:
    """A glob matching exactly the file ``path``; the file stream source lists folders or globs, not single files."""
    return path[:-1] + "[" + path[-1] + "]"


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files under folder (or glob) ``path``, read as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_completion(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now (resuming from ``checkpoint``), then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def write_batch_partition(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write ``batch`` as partition ``batch_id=<id>`` of the table at ``path``, replacing it on a re-run."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """An append-only table written by :func:`write_batch_partition`, without its ``batch_id`` column."""
    return spark.read.parquet(path).drop("batch_id")


def write_snapshot(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store a complete-mode result as the snapshot of ``batch_id``."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot written by :func:`write_snapshot`."""
    snapshots = spark.read.parquet(path)
    latest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == latest).drop("batch_id")


def upsert_partitions(batch: DataFrame, path: str, keys: list[str], partitions: list[str]) -> None:
    """Replace, by ``keys``, the rows of ``batch`` in the table at ``path`` partitioned by ``partitions``.

    Only the partitions the batch touches are read and rewritten (dynamic
    partition overwrite). The merged rows are written to a staging table
    first, because a Spark job cannot overwrite the files it is reading.
    """
    spark = batch.sparkSession
    batch = materialize(batch, "upsert_batch")
    touched = [tuple(r) for r in batch.select(*partitions).distinct().collect()]
    if not touched:
        return
    merged = batch
    if dataset_exists(spark, path):
        current = spark.read.parquet(path)
        cond = F.lit(False)
        for values in touched:
            part = F.lit(True)
            for col, value in zip(partitions, values):
                part = part & (F.col(col).isNull() if value is None else (F.col(col) == F.lit(value)))
            cond = cond | part
        cur = current.where(cond).alias("cur")
        new_keys = batch.select(*keys).alias("new")
        kept = cur.join(new_keys, [F.col(f"cur.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys], "left_anti")
        merged = kept.select(*[F.col(f"cur.{c}").cast(batch.schema[c].dataType).alias(c) for c in batch.columns]).unionByName(batch)
    staged = materialize(merged, "upsert_merged")
    # One writer task per touched partition: one file per partition folder.
    staged.repartition(*partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partitions
    ).parquet(path)
