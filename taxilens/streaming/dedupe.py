"""Passing trip records through a stream exactly once each.

Two rows are the same record when every column except ``source_file`` is
equal (NULL equal to NULL, numbers compared by value). Copies may arrive any
distance apart, so there is no watermark: the state store keeps one key per
distinct record. Doubles are keyed by value (``x + 0.0`` folds ``-0.0`` into
``0.0``) while the emitted row keeps its own values. The file sink and the
checkpoint together make the output exactly-once across restarts. For large
state, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from taxilens.sources.tables import TRIP_COLUMNS
from taxilens.streaming.common import run_to_completion


def record_keys(trips: DataFrame) -> tuple[DataFrame, list[str]]:
    """``trips`` with one value-normalised key column per record column, and their names."""
    keyed = trips
    names = []
    for c in TRIP_COLUMNS:
        key = f"_key_{c}"
        dtype = trips.schema[c].dataType
        value = F.col(c) + F.lit(0.0) if isinstance(dtype, (DoubleType, FloatType)) else F.col(c)
        keyed = keyed.withColumn(key, value)
        names.append(key)
    return keyed, names


def distinct_records(trips: DataFrame) -> DataFrame:
    """Streaming (or batch) distinct records, carrying every record column unchanged."""
    keyed, keys = record_keys(trips)
    return keyed.dropDuplicates(keys).select(*TRIP_COLUMNS)


def stream_dedupe_trips(trips: DataFrame, output_path: str, checkpoint: str) -> None:
    """Append each distinct record once to the Parquet table at ``output_path``."""
    run_to_completion(distinct_records(trips).writeStream.outputMode("append").format("parquet").option("path", output_path), checkpoint)


def read_deduped(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select(*TRIP_COLUMNS)
