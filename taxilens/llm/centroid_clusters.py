"""Clusters around centroids, with the components of vectors and centroids dealt over shards.

Lloyd's rounds on column parts: a task that holds some components of some vectors
knows only the same components of the centroids. It works out exact partial squared
distances; adding them up over the parts gives the whole distances, whose smallest
names the cluster. With that, each part's own slice of the centroids is averaged anew.

From the second round on, partial distances are sent only for centroids that can be
nearest: one that is more than twice as far from a vector's present centroid as the vector
itself can't. What is shuffled per vector and part is one number for each of the others.

All numbers are whole, so results don't depend on how rows are dealt. Ties go to the
lower centroid. Without vectors or centroids the result is empty; ids may be null or repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from taxilens.llm.vector_parts import as_table, in_parts, kept, moved, squared_distances, summed

FAR = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Clusters:
    """``members`` has ``id``, ``cluster`` and ``distance`` (squared); ``centroids`` has a row per cluster."""

    members: DataFrame
    centroids: np.ndarray


def possible(cluster: np.ndarray, reach: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Which centroids (columns) can be nearest to each vector, given how far its own may be."""
    # The small surplus keeps ties in and makes up for rounding.
    return between[cluster] <= (4 * (1 + 1e-9)) * (reach * reach)[:, None] + 1


def to_parts(state: RDD, parts: int, dealt: int) -> RDD:
    """What is known of every chunk, once for each of its parts and beside it."""
    return state.flatMap(lambda chunk: [((chunk[0], part), chunk[1]) for part in range(parts)]).partitionBy(dealt)


def clusters(rows: DataFrame, centroids: np.ndarray, rounds: int = 5, parts: int = 4) -> Clusters:
    """Move ``centroids`` for some rounds, then assign every vector to the nearest.

    ``rows`` has ``id`` and ``vector`` (whole numbers, as many as a centroid has).
    """
    ids, cells = in_parts(rows, parts)
    dealt, number = cells.getNumPartitions(), len(centroids)
    result = StructType([StructField("id", rows.schema["id"].dataType), StructField("cluster", IntegerType()), StructField("distance", LongType())])
    if not number:
        return Clusters(rows.sparkSession.createDataFrame([], result), centroids)

    # Per chunk: every vector's cluster and how far its centroid is at most. At first nothing is known.
    state = cells.filter(lambda cell: cell[0][1] == 0).map(lambda cell: (cell[0][0], (np.zeros(len(cell[1]), np.int32), np.full(len(cell[1]), np.inf))))
    # Only what is known of the vectors moves to their parts, which stay where they are.
    state, old = state.partitionBy(dealt), centroids
    placed = cells.join(to_parts(state, parts, dealt), dealt)
    for step in range(rounds + 1):
        slices = np.array_split(centroids, parts, axis=1)
        between = squared_distances(centroids, centroids).astype(float)
        shift = np.sqrt(((centroids - old).astype(float) ** 2).sum(1))

        def reachable(known, between=between, shift=shift):
            cluster, distance = known
            return possible(cluster, np.sqrt(distance) + shift[cluster], between)

        def partial(cell, slices=slices, reachable=reachable):
            (chunk, part), (x, known) = cell
            found = squared_distances(x, slices[part])[reachable(known)]
            return chunk, found.astype(np.int32) if found.max(initial=0) < (1 << 31) // parts else found

        def nearest(sums, reachable=reachable):
            total, known = sums
            near = reachable(known)
            distance = np.full(near.shape, FAR)
            distance[near] = total
            return distance.argmin(1).astype(np.int32), distance.min(1)

        whole = placed.map(partial).reduceByKey(np.add, dealt)
        before, state = state, kept(whole.join(state, dealt).mapValues(nearest))
        if step == rounds:
            break
        placed = cells.join(to_parts(state, parts, dealt), dealt)
        totals = placed.map(lambda cell: (cell[0][1], summed(cell[1][0], cell[1][1][0], number))).reduceByKey(np.add)
        slice_of = totals.map(lambda part: (part[0], moved(slices[part[0]], part[1]))).collectAsMap()
        old, centroids = centroids, np.hstack([slice_of.get(p, slices[p]) for p in range(parts)])
        before.unpersist()
    found = state.map(lambda chunk: ((chunk[0], 0), chunk[1]))
    return Clusters(as_table(found, ids, result, lambda by_part: list(by_part[0])), centroids)
