"""The zone lookup: reading it, validating it and publishing it to a relational table.

A lookup CSV may carry any header; its four columns are named by position.
Publishing replaces the target table in full, after a validation job has
proven that no location id repeats (a repeated id would multiply trips in
every join). The target is either a JDBC table (``JdbcTable``) or a table of
the Spark catalog (``CatalogTable``); both are read back the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.sources.tables import ZONE_SCHEMA, conform

# Published names of the four lookup columns, in positional order.
LOOKUP_COLUMNS = ["location_id", "borough", "zone", "service_zone"]


class RepeatedLocationError(ValueError):
    """The lookup names a location id more than once; nothing was published."""


@dataclass(frozen=True)
class JdbcTable:
    """A table in a relational database reached over JDBC."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)


@dataclass(frozen=True)
class CatalogTable:
    """A table of the Spark catalog stored as Parquet at ``path``."""

    name: str
    path: str


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """A lookup CSV with a header of any spelling; columns are taken by position.

    Text is kept exactly (``'N/A'``, case, accents, commas inside quotes,
    trailing spaces); only an empty field becomes NULL.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if len(raw.columns) < 4:
        raise ValueError(f"zone lookup needs four columns, found {len(raw.columns)}")
    named = raw.select(*raw.columns[:4]).toDF(*LOOKUP_COLUMNS)
    return by_position(named)


def by_position(df: DataFrame) -> DataFrame:
    """Name the first four columns of ``df`` ``location_id, borough, zone, service_zone``."""
    four = df.select(*[F.col(f"`{c}`") for c in df.columns[:4]]).toDF(*LOOKUP_COLUMNS)
    return four.select(
        F.col("location_id").try_cast("int").alias("location_id"),
        *[F.col(c).cast("string").alias(c) for c in LOOKUP_COLUMNS[1:]],
    )


def as_trip_lookup(published: DataFrame) -> DataFrame:
    """A published lookup in the column names trip joins use (``LocationID``, ``Borough`` …)."""
    return conform(published.toDF("LocationID", "Borough", "Zone", "service_zone"), ZONE_SCHEMA)


def repeated_ids(lookup: DataFrame) -> DataFrame:
    """Location ids that occur more than once, with their count."""
    return lookup.groupBy("location_id").count().where(F.col("count") > 1)


def publish_zone_lookup(lookup: DataFrame, target: JdbcTable | CatalogTable) -> None:
    """Replace ``target`` with ``lookup`` (columns named by position), rejecting repeated ids first."""
    named = by_position(lookup)
    bad = repeated_ids(named).limit(5).collect()
    if bad:
        ids = ", ".join(str(r["location_id"]) for r in bad)
        raise RepeatedLocationError(f"zone lookup repeats location ids: {ids}")
    if isinstance(target, JdbcTable):
        named.write.jdbc(target.url, target.table, mode="overwrite", properties=dict(target.properties))
    else:
        named.write.mode("overwrite").format("parquet").option("path", target.path).saveAsTable(target.name)


def read_published_lookup(spark: SparkSession, target: JdbcTable | CatalogTable) -> DataFrame:
    """The published lookup table as ``location_id, borough, zone, service_zone``."""
    if isinstance(target, JdbcTable):
        df = spark.read.jdbc(target.url, target.table, properties=dict(target.properties))
    else:
        df = spark.table(target.name)
    return df.select(*LOOKUP_COLUMNS)
