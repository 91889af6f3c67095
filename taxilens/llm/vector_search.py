"""Exact search for the vectors with the highest inner product, by KD-trees.

Vectors are dealt into shards, and each shard is a KD-tree: split at the median of
its widest component again and again, with a tight bounding box around every leaf.
The box bounds the score that anything inside can reach. A query visits the leaves
from the best bound down and stops at the first that cannot beat its worst hit so far.
One shard is searched first; the score of its k-th hit then goes along with the
query, so that the other shards skip whatever cannot enter the result.

Queries meet shards in blocks, so a task holds one shard and one block of queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.rows import ROW, settled

LEAF = 128
HITS = "query long, query_id long, id long, score long"
#: Stands for a null id inside the search, so that all other ids stay whole numbers.
NO_ID = (1 << 63) - 1
#: Below every score. Scores that don't fit in 64 bits count as the next that does.
NO_SCORE = -(1 << 63)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of a KD-tree over ``points``, as row numbers."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        part = points[rows]
        order = np.argpartition(part[:, np.argmax(part.max(0) - part.min(0))], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, for every query and point."""
    rough = queries.astype(np.float64) @ points.T.astype(np.float64)
    reach = float(np.abs(queries.astype(np.float64)).max(initial=0)) * float(np.abs(points.astype(np.float64)).max(initial=0)) * points.shape[1]
    if reach < 1 << 53:
        return rough.astype(np.int64)
    return np.where(np.abs(rough) < float(1 << 63), queries @ points.T, np.where(rough < 0, NO_SCORE + 1, -(NO_SCORE + 1)))


def search(points: np.ndarray, ids: np.ndarray, keys: np.ndarray, queries: np.ndarray, own: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best points of each query as (query, score, id), only those that reach its score in ``least``.

    ``own`` is the key of the query itself, which is no hit. Of equal scores the
    smaller id is better.
    """
    parts = leaves(points)
    low, high = np.array([points[p].min(0) for p in parts]), np.array([points[p].max(0) for p in parts])
    wide, high, low = queries.astype(np.float64), high.astype(np.float64), low.astype(np.float64)
    bound = np.maximum(wide, 0) @ high.T + np.minimum(wide, 0) @ low.T
    # Bounds of large numbers are rounded, so they get some room.
    bound += (np.abs(wide).sum(1) * max(np.abs(high).max(), np.abs(low).max()) * 2.0**-40)[:, None]
    best = np.argsort(-bound, axis=1)
    score, hit = np.full((len(queries), k), NO_SCORE), np.full((len(queries), k), np.iinfo(np.int64).max)
    floor, going = least.copy(), np.arange(len(queries))
    for turn in range(len(parts)):
        leaf = best[going, turn]
        going = going[bound[going, leaf] >= floor[going]]
        if not len(going):
            break
        leaf = best[going, turn]
        order = np.argsort(leaf, kind="stable")
        for who in np.split(going[order], np.flatnonzero(np.diff(leaf[order])) + 1):
            rows = parts[best[who[0], turn]]
            new = products(queries[who], points[rows])
            new[own[who][:, None] == keys[rows]] = NO_SCORE
            better = new.max(axis=1) >= floor[who]
            who, new = who[better], new[better]
            both, names = np.hstack([score[who], new]), np.hstack([hit[who], np.broadcast_to(ids[rows], new.shape)])
            top = np.lexsort((names, ~both), axis=-1)[:, :k]
            score[who], hit[who] = np.take_along_axis(both, top, 1), np.take_along_axis(names, top, 1)
            floor[who] = np.maximum(floor[who], score[who, -1])
    query, rank = np.nonzero((score > NO_SCORE) & (score >= least[:, None]))
    return query, score[query, rank], hit[query, rank]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The first ``width`` components of every vector; missing ones are 0."""
    lists = table["vector"].combine_chunks()
    values, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(sizes), width), np.int64)
    row, column = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    matrix[row[inside], column[inside]] = values[inside]
    return matrix


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, shard_size: int = 8192, block_size: int = 16384) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` has ``id``, ``vector`` (array of whole numbers) and the row key; the
    rows for which ``is_query`` holds are the queries, and are searched for too, but
    never by themselves. Components that the shorter of two vectors lacks count as 0. Returns
    ``query_id``, ``rank``, ``id`` and ``score``; equal scores rank by id, null ids last.
    """
    vectors = settled(vectors.select(ROW, F.coalesce("id", F.lit(NO_ID)).alias("id"), "vector", is_query.alias("asks")).where("vector is not null"))
    size, asking = vectors.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = size // shard_size + 1, asking // block_size + 1
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64(ROW), F.lit(shards)))
    queries = vectors.where("asks").withColumn("block", F.pmod(F.xxhash64(ROW), F.lit(blocks))).drop("asks")

    def meet(_: tuple, points: pa.Table, asked: pa.Table) -> pa.Table:
        if not points.num_rows or not asked.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        own = asked[ROW].to_numpy()
        # What only one side has adds nothing to a product.
        width = max(1, min(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (points, asked)))
        query, score, hit = search(_matrix(points, width), points["id"].to_numpy(), points[ROW].to_numpy(), _matrix(asked, width), own, asked["least"].to_numpy(), k)
        return pa.table({"query": own[query], "query_id": asked["id"].to_numpy()[query], "id": hit, "score": score})

    def searched(asked: DataFrame, low: int, high: int) -> DataFrame:
        points = dealt.where(F.col("shard").between(low, high)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block")
        asked = asked.select(*(F.col(c).alias(c) for c in asked.columns), F.explode(F.sequence(F.lit(low), F.lit(high))).alias("shard")).groupBy("shard", "block")
        return points.cogroup(asked).applyInArrow(meet, HITS)

    hits = settled(searched(queries.withColumn("least", F.lit(NO_SCORE)), 0, 0))
    if shards > 1:
        kth = hits.groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
        bounded = queries.join(kth, F.col(ROW) == F.col("query"), "left").drop("query").withColumn("least", F.coalesce("kth", F.lit(NO_SCORE))).drop("kth")
        hits = hits.union(searched(bounded, 1, shards - 1))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select(F.nullif("query_id", F.lit(NO_ID)).alias("query_id"), "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score")
