"""Month-partitioned warehouse tables in the Spark catalog.

Tables are Parquet, partitioned by integer ``year`` and ``month``. Loading a
month uses a *static* ``INSERT OVERWRITE … PARTITION (year=…, month=…)``: it
replaces exactly that partition, also when the month has no rows (dynamic
overwrite would leave an emptied month untouched), and never touches another
month. The write goes through Spark's commit protocol, so a stopped load
leaves no partial files and a rerun replaces the partition again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions import parse_month


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_month_table(spark: SparkSession, name: str, columns: DataFrame, location: str) -> None:
    """Create ``name`` partitioned by ``year`` and ``month`` if missing, with ``columns``' schema.

    When the location already holds partitions (a table re-attached in a new
    session), they are registered with the catalog.
    """
    if spark.catalog.tableExists(name):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields if f.name not in ("year", "month"))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}, year INT, month INT) "
        f"USING parquet PARTITIONED BY (year, month) LOCATION '{location}'"
    )
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as exc:
        if "does not exist" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
            raise


def replace_month(spark: SparkSession, name: str, rows: DataFrame, month: str) -> None:
    """Replace partition ``month`` of table ``name`` with ``rows`` (data columns only, table order)."""
    y, m = parse_month(month)
    data_cols = [f.name for f in spark.table(name).schema.fields if f.name not in ("year", "month")]
    view = f"month_rows_{uuid.uuid4().hex[:12]}"
    rows.select(*[F.col(f"`{c}`") for c in data_cols]).createOrReplaceTempView(view)
    try:
        select = ", ".join(f"`{c}`" for c in data_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION (year={y}, month={m}) SELECT {select} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def month_partition(spark: SparkSession, name: str, month: str) -> DataFrame:
    """Partition ``month`` of table ``name`` (partition pruning reads only that folder)."""
    y, m = parse_month(month)
    return spark.table(name).where((F.col("year") == y) & (F.col("month") == m))


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet dataset with at least one file."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def replace_months(df: DataFrame, path: str) -> None:
    """Replace the ``year``/``month`` partitions of the dataset at ``path`` that ``df`` has rows for, and no others."""
    even = df.hint("rebalance", "year", "month")
    even.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path)


def write_partitioned(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet dataset at ``path``, partitioned by ``year`` and ``month``."""
    df.write.mode("overwrite").partitionBy("year", "month").parquet(path)
