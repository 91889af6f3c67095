"""Named corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm import byte_repeats, centroid_clusters, language_model, line_runs, near_copies, packing, quality, secret_scan, source_mix, toxicity
from taxilens.llm import vector_codes, vector_copies, vector_parts, vector_search
from taxilens.llm.rows import ROW, picked


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(doc_id: str):
    """Whether labels of this document are kept for judging a model."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model trained on the documents whose labels are not held out."""
    known = picked(labels, id="doc_id", label="toxic").where(~_held_out("id")).select("id", "label")
    return toxicity.fitted(picked(docs, id="doc_id", text="text").drop("__row"), known)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from 0 to 1, by a model that never saw the labels of held-out ones."""
    docs = _table(spark, folder, "documents")
    model = toxicity_model(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines, of 50 words or more, that an earlier one has too."""
    docs = picked(_table(spark, folder, "documents"), doc_id="doc_id", text="text").drop(ROW)
    return line_runs.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def source_mix_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weights 1, 2, 3 takes."""
    mixed = source_mix.mix(_table(spark, folder, "documents"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), F.size("draws").alias("times"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 512 to 8,192 words."""
    docs = picked(_table(spark, folder, "documents"), id="doc_id", text="text")
    return packing.pack(docs.withColumn("length", F.regexp_count("text", F.lit(r"\S+")))).drop(ROW).withColumnRenamed("id", "doc_id")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id in its group of near copies, and whether it is the one kept."""
    return near_copies.near_copies(_table(spark, folder, "documents")).select(F.col("id").alias("doc_id"), "class_id", "kept")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the certain ones, and all spans."""
    docs = _table(spark, folder, "documents")

    def joined(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    span = F.struct("start", "rank", "end", "kind")
    certain = F.col("kind").isin(*secret_scan.CERTAIN)
    found = secret_scan.secrets(docs).groupBy(ROW).agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.count_if("live").alias("n_live"),
        joined(F.collect_list(F.when(certain, span))).alias("base"),
        joined(F.collect_list(span)).alias("spans"),
    )
    counts = [F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in (*secret_scan.KINDS, "live")]
    every = picked(docs, doc_id="doc_id").join(found, ROW, "left")
    return every.select("doc_id", *counts[:3], F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"), *counts[3:])


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by inner product of whole numbers, of every twentieth vector."""
    rows = picked(_table(spark, folder, "embeddings"), id="vec_id", vector="embedding").where(vector_search.usable(F.col("vector")))
    whole = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(F.lit(64) * x.cast("double"))))
    return vector_search.nearest(whole, F.coalesce(F.col("id") % 20 == 0, F.lit(False))).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def vector_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with the number of others at a cosine of 0.95 or more, and the group that such links make."""
    rows = picked(_table(spark, folder, "embeddings"), id="vec_id", vector="embedding")
    found = vector_copies.vector_groups(rows)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("group_id").alias("component_id"), F.col("id").eqNullSafe(F.col("group_id")).alias("kept"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when all strings of 100 bytes that stand earlier in the corpus go."""
    cut = byte_repeats.drop_repeated_bytes(_table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", removed.cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from 0 to 1, by classifiers that never saw the labels of held-out ones."""
    docs = _table(spark, folder, "documents")
    known = picked(_table(spark, folder, "labels"), id="doc_id", label="quality").where(~_held_out("id")).select("id", "label")
    model = quality.co_train(picked(docs, id="doc_id", text="text", lang="lang", source="source").drop(ROW), known)
    scored = docs.select("doc_id", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"), model.score(F.col("text"), F.col("lang"), F.col("source")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _first_vectors(rows: DataFrame, order: list, number: int, size: int) -> np.ndarray:
    """The vectors of the first rows in an order, one per line."""
    first = rows.orderBy(*order, "vector").limit(number).select("vector").collect()
    return np.array([r["vector"] for r in first], np.int64).reshape(len(first), size)


def _digest(numbers) -> str:
    """SHA-256 of whole numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of 64 components with its cluster, of 40, and how tight the clusters are."""
    found = picked(_table(spark, folder, "embeddings"), id="vec_id", vector="embedding").where(vector_search.usable(F.col("vector")) & (F.size("vector") == 64))
    rows = found.withColumn("vector", vector_parts.whole_numbers(F.col("vector"), 256))
    starts = _first_vectors(rows, [F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256).asc_nulls_last()], 40, 64)
    made = centroid_clusters.clusters(rows, starts)
    members = made.members.withColumnsRenamed({"id": "vec_id"})
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).select("*", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"))
    names = spark.createDataFrame([(i, _digest(c)) for i, c in enumerate(made.centroids)], "cluster int, centroid_sha256 string")
    return members.join(F.broadcast(inertia.join(names, "cluster")), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_codes_of_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four bytes, one per quarter of its components, and what the codes lose.

    Vectors of another length than most (the shorter, if two are as common) have no code.
    """
    found = picked(_table(spark, folder, "embeddings"), id="vec_id", label="label", vector="embedding").where(vector_search.usable(F.col("vector")))
    common = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    rows = found.where(F.size("vector") == size).select(F.struct("id", "label").alias("id"), vector_parts.whole_numbers(F.col("vector"), 1024).alias("vector"))
    starts = _first_vectors(rows, [F.col("id.id").asc_nulls_last()], 256, size)
    made = vector_codes.encode(rows, np.array_split(starts, 4, axis=1))
    members = made.members.select("id.*", F.lower(F.hex("code")).alias("code"), "error")
    by_label = members.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = _digest(x for book in made.codebooks for x in book.ravel())
    together = members.alias("m").join(by_label.alias("l"), F.col("m.label").eqNullSafe(F.col("l.label")))
    return together.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by a language model that never saw a tenth of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = picked(_table(spark, folder, "documents"), doc_id="doc_id", text="text").withColumn("held_out", held_out)
    found = language_model.scores(docs.withColumn("training", ~F.col("held_out")))
    return found.drop(ROW, "training")
