"""Connected components of a graph given as links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.rows import ROW, settled
from taxilens.workspace import shuffles_dropped


def _least(links: DataFrame) -> DataFrame:
    """The least node that each node hangs on."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _raised(links: DataFrame) -> DataFrame:
    """Hang nodes higher: each on what its neighbour hangs on, and then that and its other neighbours on the least of them.

    ``links`` hang greater nodes (``a``) on lesser ones (``b``), and so do the new ones.
    """
    higher = links.join(_least(links).withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("least", "b").alias("b"))
    joined = higher.join(_least(higher), "a")
    tied = joined.select(F.inline(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
    return tied.where("a <> b").distinct()


def _hang_on_roots(links: DataFrame) -> bool:
    """Whether every node that hangs on another hangs on one only, and nothing hangs on it."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))))
    with shuffles_dropped(links.sparkSession):
        return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("below")).where("ups > 1 or ups = 1 and below = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it reaches, for every node of ``links`` (``a``, ``b``) but the roots themselves.

    Every link hangs its greater node on its lesser one. Rounds hang nodes higher until
    each hangs on its root; links that do so already need none. No node's neighbours are
    ever gathered in one place.
    """
    links = settled(links.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while not _hang_on_roots(links):
        links = settled(_raised(links))
    return links.toDF("node", "root")


def groups(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows (row key, ``id``) with ``group_id``, the smallest id that links lead to, and ``first``: whether it is that row.

    ``links`` joins row keys. Of rows that share the smallest id, one is first.
    """
    tied = components(links)
    linked = tied.union(tied.select("root", "root").distinct()).toDF(ROW, "root")
    heads = linked.join(rows.select(ROW, "id"), ROW).groupBy("root").agg(F.min(F.struct("id", ROW)).alias("head"))
    joined = rows.select(ROW, "id").join(linked.join(heads, "root").select(ROW, "head"), ROW, "left")
    alone = F.col("head").isNull()
    return joined.select(ROW, "id", F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("group_id"), (alone | (F.col(f"head.{ROW}") == F.col(ROW))).alias("first"))
