"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept, as they were written to
Parquet, and all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm import line_runs, near_copies, packing, source_mix
from taxilens.llm.queries import toxicity_model
from taxilens.llm.rows import ROW, restored, whole
from taxilens.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    text = F.col(f"__c{docs.columns.index('text')}")
    return restored(whole(docs).where(model.score(text) < 0.5), docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out runs of lines that an earlier document has; drop documents that had nothing else.

    ``n_chars`` follows the new text.
    """
    cut = line_runs.drop_repeated_lines(docs)
    rows = cut.toDF(*(f"__c{i}" for i in range(len(docs.columns))), "__lines", "__removed")
    text = F.col(f"__c{docs.columns.index('text')}")
    left = rows.where((F.col("__removed") == 0) | text.rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return restored(left, docs)
    size = F.col(f"__c{docs.columns.index('n_chars')}")
    changed = F.when(F.col("__removed") == 0, size).otherwise(F.length(text)).cast(docs.schema["n_chars"].dataType)
    return restored(left.withColumn("__size", changed), docs, n_chars="__size")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    dropped = near_copies.near_copies(docs).where(~F.col("kept")).select(ROW)
    return restored(whole(docs).join(dropped, ROW, "left_anti"), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the sources by their weights; a document comes as often as it is drawn."""
    return source_mix.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in a training sequence, with the text that goes there."""
    return packing.pack_texts(docs, source_mix.WORD)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-copy dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
