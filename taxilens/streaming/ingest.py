"""Ingesting raw trip CSV files as they land.

The source yields lines: either of raw CSV files in a landing folder, which Spark splits
like any large text and each micro-batch numbers, or of a table of numbered lines
(``file_name, line_number, line``), where a file may be spread over several micro-batches. Lines are
parsed with the same rules as the batch parser (header binding by name, malformed values
NULL); typed rows are appended to the trip table and malformed lines to the quarantine
table.

Every line is first kept as it landed. That tells which lines are new, supplies the
header to lines that come in a later batch, and holds lines that come before theirs
until it arrives. A micro-batch looks only at earlier lines whose file names lie in the range
of its own; the statistics in the Parquet files let Spark skip the others.

Exactly once: the source's offsets live in the checkpoint, all tables are written as
partition ``batch_id=<id>`` (a re-run batch replaces its own output), and a line that
lands again under the same file name and number adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from taxilens.sources.csv_lines import PARSED_COLUMNS, classify_lines
from taxilens.sources.raw_files import numbered, split_lines
from taxilens.sources.warehouse import dataset_exists
from taxilens.streaming.common import read_batches, run_to_completion, write_batch_partition
from taxilens.workspace import materialize

LINE_KEY = ["file_name", "line_number"]
LINE_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("file_name", StringType()), StructField("line_number", LongType()), StructField("line", StringType())]
)


def landing_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the raw CSV files landing under ``landing_dir``; ``file_name`` is the path below it.

    A file is never spread over micro-batches, but over tasks if it is large.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return split_lines(reader.load(landing_dir), landing_dir)


def earlier_lines(batch: DataFrame, batch_id: int, landed_path: str) -> DataFrame:
    """What landed before ``batch_id`` under file names from the first to the last of ``batch``."""
    spark = batch.sparkSession
    if not dataset_exists(spark, landed_path):
        return spark.createDataFrame([], batch.schema)
    first, last = batch.agg(F.min("file_name"), F.max("file_name")).first()
    landed = spark.read.parquet(landed_path).where(F.col("batch_id") < batch_id)
    return landed.where(F.col("file_name").between(first, last)).select(*batch.columns)


def ingest_batch(batch: DataFrame, batch_id: int, trips_path: str, quarantine_path: str, landed_path: str) -> None:
    """Keep the lines of one micro-batch that are new, and parse those whose header is known by now."""
    spark = batch.sparkSession
    if "line_number" not in batch.columns:
        batch = numbered(batch)
    landed = earlier_lines(batch, batch_id, landed_path)
    fresh = batch.dropDuplicates(LINE_KEY).join(landed, LINE_KEY, "left_anti")
    write_batch_partition(fresh.sortWithinPartitions("file_name"), landed_path, batch_id)
    fresh = spark.read.schema(batch.schema).parquet(f"{landed_path}/batch_id={batch_id}")

    header = F.col("line_number") == 1
    known, new = landed.where(header), fresh.where(header)
    waiting = landed.where(~header).join(new, "file_name", "left_semi")
    headed = fresh.where(~header).join(known.unionByName(new), "file_name", "left_semi")
    ready = materialize(known.unionByName(new).unionByName(waiting).unionByName(headed), "ingest_lines")
    classified = materialize(classify_lines(ready), "ingest_batch")
    write_batch_partition(classified.where(F.col("line") != "").select(*PARSED_COLUMNS), trips_path, batch_id)
    write_batch_partition(
        classified.where(F.size("reasons") > 0).select("file_name", "line_number", "reasons", "line"), quarantine_path, batch_id
    )


def stream_csv_ingest(lines: DataFrame, trips_path: str, quarantine_path: str, landed_path: str, checkpoint: str) -> None:
    """Run the ingest over every file available now, resuming from ``checkpoint``."""
    run_to_completion(
        lines.writeStream.foreachBatch(lambda b, i: ingest_batch(b, i, trips_path, quarantine_path, landed_path)),
        checkpoint,
    )


def read_ingested(spark: SparkSession, trips_path: str) -> DataFrame:
    return read_batches(spark, trips_path).select(*PARSED_COLUMNS)
