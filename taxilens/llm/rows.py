"""Row keys, shared intermediate tables and input columns, as the corpus operators use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.workspace import ensure_checkpoint_dir, shuffles_dropped

#: Key of an input row. Ids may be null or repeated, so operators join on this one.
ROW = "__row"


def picked(df: DataFrame, **columns: str) -> DataFrame:
    """Columns of ``df`` under new names, with a key for every row.

    ``picked(df, id="doc_id")`` finds the column spelled exactly ``doc_id``, the
    first if there are several, whatever other columns are called. The key
    follows from a row's place in its input split, so a task that runs again
    after a lost executor gives the same keys. That holds for tables read from files,
    filtered or not; write the result of a join, aggregate or repartition first.
    """
    at = {new: df.columns.index(old) for new, old in columns.items()}
    plain = df.toDF(*(f"__c{i}" for i in range(len(df.columns))))
    return plain.select(*(F.col(f"__c{i}").alias(new) for new, i in at.items()), F.monotonically_increasing_id().alias(ROW))


def whole(df: DataFrame) -> DataFrame:
    """All columns of ``df`` under neutral names, with the same row keys that ``picked`` gives."""
    return df.toDF(*(f"__c{i}" for i in range(len(df.columns)))).withColumn(ROW, F.monotonically_increasing_id())


def restored(rows: DataFrame, like: DataFrame, **changed: str) -> DataFrame:
    """Rows of ``whole(like)`` under the column names of ``like``; ``changed`` names columns taken from others."""
    source = {like.columns.index(old): new for old, new in changed.items()}
    return rows.select(*(F.col(source.get(i, f"__c{i}")).alias(f"__c{i}") for i in range(len(like.columns)))).toDF(*like.columns)


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the shared checkpoint folder, and go on from there.

    Spark removes the files when nothing refers to them any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint()
