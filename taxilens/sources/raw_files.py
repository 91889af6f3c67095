"""Reading raw trip CSV files in place, as numbered lines.

Monthly files differ in their headers, so they cannot be read with one CSV
schema; instead every file is read as text lines and parsed by
:mod:`taxilens.sources.csv_lines`, which binds fields by each file's own
header. Files are split by the text reader like any large input (no file has
to fit in one task): each line carries its file and the start offset of its
split, lines of one split are numbered in read order, and a small per-split
table of line counts turns that into the line number within the file.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.sources.csv_lines import parse_trip_csv, read_month_file

LINE_COLUMNS = ["line_id", "file_name", "line_number", "line"]


def path_part(uri: str) -> str:
    """The path of a folder URI without scheme and authority (``s3a://b/x`` → ``/x``; local paths made absolute)."""
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/.*)?$", uri)
    if m:
        return (m.group(1) or "").rstrip("/")
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/").rstrip("/")
    return os.path.abspath(uri).rstrip("/")


def relative_name(file_uri: Column, root: str) -> Column:
    """The part of a file URI below folder ``root`` (e.g. ``raw/2024-01/part-00000.csv``)."""
    escaped = "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in path_part(root))
    return F.regexp_extract(file_uri, escaped + "/(.*)$", 1)


def split_lines(files: DataFrame, root: str) -> DataFrame:
    """Lines of text files below ``root``, read in a batch or as a stream, with their file and where their split begins."""
    return files.select(
        relative_name(F.col("_metadata.file_path"), root).alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )


def numbered(lines: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """``split_lines`` output, just as it was read, with ``line_id`` and the line's number in its file."""
    raw = lines.withColumn("rid", F.monotonically_increasing_id())
    # Rows of one split are read by one task in order and get consecutive ids.
    splits = raw.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("first_rid"))
    before = F.coalesce(
        F.sum("n").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = splits.select("file_name", "block", "first_rid", before.alias("lines_before"))
    small = offsets.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    placed = raw.join(F.broadcast(offsets) if small else offsets, ["file_name", "block"])
    number = (F.col("lines_before") + F.col("rid") - F.col("first_rid") + 1).cast("long")
    return placed.select(F.col("rid").alias("line_id"), "file_name", number.alias("line_number"), "line")


def read_lines(spark: SparkSession, root: str, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Every line of every file below ``root`` as ``line_id, file_name, line_number, line``."""
    return numbered(split_lines(spark.read.option("recursiveFileLookup", True).text(root), root), max_broadcast_rows)


def scan_trip_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed trip rows of every raw CSV file below ``root`` (header binding by name, malformed values NULL)."""
    return parse_trip_csv(read_lines(spark, root))


def scan_month_files(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Typed trip rows of month ``month``'s files, ``<root>/raw/<month>/…``; no rows when there are none."""
    folder = f"{root.rstrip('/')}/raw/{month}"
    try:
        lines = read_lines(spark, folder)
        lines.schema
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        empty = spark.createDataFrame([], "line_id bigint, file_name string, line_number bigint, line string")
        return read_month_file(empty, month)
    named = lines.withColumn("file_name", F.concat(F.lit(f"raw/{month}/"), F.col("file_name")))
    return read_month_file(named, month)
