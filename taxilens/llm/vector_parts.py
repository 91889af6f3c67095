"""Integer vectors in column parts, dealt over the cluster, for iterative grouping.

Vectors are cut into chunks of rows, and each chunk into parts of consecutive
components. A part is one numpy matrix under the key ``(chunk, part)``. The parts are
shuffled once; what rounds compute from them under the same keys stays where it is.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilens.workspace import ensure_checkpoint_dir

#: Larger components count as this, so that squared distances of some hundred components fit in 64 bits.
LARGEST = 1 << 26
CHUNK = 8192


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down, within ``LARGEST``."""
    limit = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * scale))))


def in_parts(rows: DataFrame, parts: int) -> tuple[RDD, RDD]:
    """The ids of every chunk, and its parts as matrices dealt by ``(chunk, part)``.

    ``rows`` has ``id`` (of any type) and ``vector`` (whole numbers, equally many in
    every row); read it from files, so that a task that runs again cuts the same chunks.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, number = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                some = batch.slice(start, CHUNK)
                matrix = some["vector"].flatten().to_numpy().reshape(some.num_rows, -1)
                matrix = matrix.astype(np.int16 if np.abs(matrix).max(initial=0) < 1 << 15 else np.int32)
                for part, columns in enumerate([some["id"], *np.array_split(matrix, parts, axis=1)], -1):
                    yield pa.record_batch([pa.array([first + number]), pa.array([part], pa.int32()), pa.array([pickle.dumps(columns)])], ["chunk", "part", "data"])
                number += 1

    cells = rows.select("id", "vector").mapInArrow(cut, "chunk long, part int, data binary").rdd
    dealt = cells.map(lambda r: ((r[0], r[1]), bytes(r[2]))).partitionBy(parts * max(cells.getNumPartitions(), 1))
    return dealt.filter(lambda cell: cell[0][1] < 0).mapValues(pickle.loads), dealt.filter(lambda cell: cell[0][1] >= 0).mapValues(pickle.loads)


def kept(cells: RDD) -> RDD:
    """Have the next job store ``cells`` in the shared checkpoint folder, and compute them once only."""
    ensure_checkpoint_dir(SparkSession.active())
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    cells.checkpoint()
    return cells


def as_table(chunks: RDD, ids: RDD, schema: StructType, columns: Callable[[dict], list[np.ndarray]]) -> DataFrame:
    """One row per vector: its id, and the columns that ``columns`` makes of a chunk's results by part.

    ``chunks`` has results under ``(chunk, part)``.
    """

    def rows(found) -> bytes:
        by_part = dict(found)
        return pickle.dumps([by_part[-1], *columns({p: v for p, v in by_part.items() if p >= 0})])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch["data"]:
                yield pa.record_batch([pa.array(c) for c in pickle.loads(chunk.as_py())], schema.names)

    together = ids.union(chunks).map(lambda cell: (cell[0][0], (cell[0][1], cell[1]))).groupByKey(ids.getNumPartitions())
    return SparkSession.active().createDataFrame(together.map(lambda chunk: (rows(chunk[1]),)), "data binary").mapInArrow(unpacked, schema)


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices of whole numbers."""
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(y).max(initial=0)))
    # Matrix products are fast for floats, and exact as long as every sum stays under 2 ** 53.
    kind = np.float64 if 4 * largest**2 * max(x.shape[1], 1) < 1 << 53 else np.int64
    x, y = x.astype(kind), y.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype(np.int64)


def summed(x: np.ndarray, which: np.ndarray, groups: int) -> np.ndarray:
    """Per group the sums of its rows, and in a last column their number."""
    total = np.zeros((groups, x.shape[1] + 1), np.int64)
    order = np.argsort(which, kind="stable")
    present, first = np.unique(which[order], return_index=True)
    if len(present):
        total[present, :-1] = np.add.reduceat(x[order].astype(np.int64), first)
        total[present, -1] = np.diff(np.r_[first, len(order)])
    return total


def moved(centres: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The means of all groups, rounded down; groups without members stay where they are."""
    count = totals[:, -1:]
    return np.where(count > 0, totals[:, :-1] // np.maximum(count, 1), centres)
