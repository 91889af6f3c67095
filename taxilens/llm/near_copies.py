"""Find documents that are nearly the same, by weighted overlap of their word runs.

A document is a weighted set: its runs of five words, each weighted by how often it
occurs and, mildly, by how few documents have it. Two documents are near copies if
their weighted Jaccard similarity is 0.8 or more.

Consistent weighted sampling draws a run from each document so that two documents
draw the same one with a probability equal to their similarity. Several draws make a
band; documents that agree on a whole band share a bucket. They are first compared in
full with the first and the last document of the bucket, which joins most near copies
into groups. Then the documents of a bucket that are still in different groups are
compared with each other, so no near copies that share a bucket are missed. Groups are
what the confirmed links connect. Exact copies are folded into one document first.

How many documents have a run is counted over all of them, in a table of fixed size
whose cells runs share; frequent runs, which the weights are about, stand out in it.

Null and empty texts, and texts without words, are near copies of nothing. Texts of
under five words count as one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.components import components, groups
from taxilens.llm.rows import ROW, picked, settled
from taxilens.llm.text_hash import column_bytes, mixed, shingle_hashes, word_hashes
from taxilens.workspace import shuffles_dropped

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS, DRAWS_PER_BAND = 12, 4
#: Cells that count the documents of each run.
CELLS = 1 << 18
#: A run that one document has weighs up to this much more than one that all have.
RARITY = 0.25
#: Rows of random numbers that runs share.
DICE = 1 << 14
#: Documents compared with the same one by one task, about.
COMPARED = 500
#: Documents of a bucket, about, that are held together to compare each with each.
BLOCK = 250


def _runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct runs of each text, ascending, and how often each occurs."""
    data, offsets = column_bytes(column)
    starts, words = word_hashes(data)
    cuts = np.searchsorted(starts, offsets)
    for low, high in zip(cuts[:-1], cuts[1:]):
        yield np.unique(shingle_hashes(words[low:high], RUN_WORDS), return_counts=True)


def _cell(runs: np.ndarray) -> np.ndarray:
    return (runs & np.uint64(CELLS - 1)).astype(np.int64)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        for runs, _ in _runs(batch["text"]):
            np.add.at(counts, _cell(runs), 1)
    at = np.flatnonzero(counts)
    yield pa.record_batch({"cell": pa.array(at, pa.int64()), "n": pa.array(counts[at])})


def run_weights(texts: DataFrame) -> np.ndarray:
    """Weight of the runs of every cell, from 1 to 1 + ``RARITY``, from all texts."""
    with shuffles_dropped(texts.sparkSession):
        counted = texts.select("text").mapInArrow(_count_runs, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    having = np.zeros(CELLS)
    having[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    size = texts.count()
    return (1 + RARITY * np.maximum(0, np.log((2 + size) / (1 + having)) / np.log(2 + size))).astype(np.float32)


@lru_cache(1)
def _dice() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random, shape = np.random.default_rng(5), (DICE, BANDS * DRAWS_PER_BAND)
    return random.gamma(2, 1, shape).astype(np.float32), np.log(random.gamma(2, 1, shape)).astype(np.float32), random.random(shape, np.float32)


def band_keys(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Draw from a weighted set of runs and hash the draws of each band."""
    step, log_c, shift = _dice()
    best, drawn = np.full(step.shape[1], np.inf, np.float32), np.zeros(step.shape[1], np.uint64)
    columns = np.arange(step.shape[1])
    for low in range(0, len(runs), 4096):
        part, log_weight = runs[low : low + 4096], np.log(weights[low : low + 4096])[:, None]
        dice = ((part >> np.uint64(20)) & np.uint64(DICE - 1)).astype(np.int64)
        r, beta = step[dice], shift[dice]
        level = np.floor(log_weight / r + beta)
        value = log_c[dice] - r * (level - beta + 1)
        at = value.argmin(axis=0)
        least = value[at, columns]
        better = least < best
        best[better] = least[better]
        drawn[better] = mixed(part[at] + level[at, columns].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[better]
    return shingle_hashes(drawn, DRAWS_PER_BAND)[::DRAWS_PER_BAND].view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets, each as ascending runs and their weights."""
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    same = b[0][at] == a[0]
    common = float(np.minimum(a[1][same], b[1][at[same]]).sum(dtype=np.float64))
    return common / (float(a[1].sum(dtype=np.float64)) + float(b[1].sum(dtype=np.float64)) - common)


def _met(distinct: DataFrame) -> DataFrame:
    """Documents that share a bucket (``band``, ``key``) with others, with its first (``low``), its last (``high``) and their number (``n``)."""
    members = distinct.select(ROW, F.posexplode("keys").alias("band", "key"))
    ends = members.groupBy("band", "key").agg(F.min(ROW).alias("low"), F.max(ROW).alias("high"), F.count("*").alias("n")).where("n > 1")
    return members.join(ends, ["band", "key"])


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs (row, ``with``) of documents to compare: each with the first and the last of its buckets."""
    pairs = met.select(ROW, F.explode(F.array("low", "high")).alias("with"), "low")
    return pairs.where((F.col(ROW) != F.col("with")) & ((F.col(ROW) != F.col("low")))).select(ROW, "with").distinct()


def _confirmed(texts: DataFrame, pairs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The pairs that are similar enough. Each text travels to the documents that it is compared with."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, held = None, None
        for batch in batches:
            a, b = [], []
            for row, other, (runs, counts) in zip(batch[ROW].to_pylist(), batch["with"].to_pylist(), _runs(batch["text"])):
                mine = runs, counts * weights[_cell(runs)]
                if row == other:
                    host, held = row, mine
                elif host == other and similarity(mine, held) >= SIMILARITY:
                    a.append(row)
                    b.append(other)
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    tasks = pairs.groupBy("with").agg((F.count("*") / COMPARED).cast("long").alias("more"))
    hosts = tasks.select(F.col("with").alias(ROW), "with", F.explode(F.sequence(F.lit(0).cast("long"), "more")).alias("part"))
    guests = pairs.join(tasks, "with").select(ROW, "with", F.pmod(F.xxhash64(ROW), F.col("more") + 1).alias("part"))
    gathered = texts.join(hosts.union(guests), ROW).select(ROW, "with", "part", "text")
    sorted_ = gathered.repartition("with", "part").sortWithinPartitions("with", "part", F.col(ROW) != F.col("with"))
    return sorted_.mapInArrow(compare, "a long, b long")


def _blocks(met: DataFrame, tied: DataFrame) -> DataFrame:
    """Deal documents of different groups that share a bucket into blocks (``block``) in which any two of them meet.

    The ends of a bucket are left out, as all others were compared with them. A group
    that fills blocks of its own meets only the others, not itself.
    """
    bucket = ["band", "key"]
    rooted = met.where("n > 3").join(tied.withColumnRenamed("node", ROW), ROW, "left").withColumn("root", F.coalesce("root", ROW))
    apart = rooted.groupBy(bucket).agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select(bucket)
    inner = settled(rooted.join(apart, bucket).where((F.col(ROW) > F.col("low")) & (F.col(ROW) < F.col("high"))).select(ROW, "root", *bucket))

    sizes = inner.groupBy(*bucket, "root").agg(F.count("*").alias("n"))
    small = F.col("n") < BLOCK
    mixed_ = sizes.groupBy(bucket).agg(F.sum(F.when(small, F.col("n")).otherwise(0)).alias("others"), F.count("*").alias("roots")).where("roots > 1")
    parts = F.when(small, F.struct(F.lit(-1).cast("long").alias("own"), F.pmod(F.xxhash64("root"), F.floor(F.col("others") / BLOCK) + 1).alias("part")))
    parts = parts.otherwise(F.struct(F.col("root").alias("own"), F.pmod(F.xxhash64(ROW), F.floor(F.col("n") / BLOCK) + 1).alias("part")))
    dealt = inner.join(sizes.join(mixed_, bucket), [*bucket, "root"]).select(ROW, "root", *bucket, parts.alias("side"))
    sides = dealt.select(*bucket, "side").distinct()
    meeting = sides.join(sides.withColumnRenamed("side", "other"), bucket).where((F.col("side.own") != F.col("other.own")) | (F.col("side.own") == -1))
    block = F.struct(*bucket, F.least("side", "other").alias("x"), F.greatest("side", "other").alias("y"))
    return dealt.join(meeting, [*bucket, "side"]).select(ROW, "root", "band", (F.col("side") > F.col("other")).alias("second"), (F.col("side") == F.col("other")).alias("alone"), block.alias("block"))


def links_within(sets: list[tuple[np.ndarray, np.ndarray]], roots: np.ndarray, apart: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of weighted sets that are similar enough, as far as they join different groups.

    ``roots`` names the group of each set; ``apart`` tells which pairs may be compared.
    """
    starts = np.cumsum([0, *(len(runs) for runs, _ in sets)])
    names, run = np.unique(np.concatenate([runs for runs, _ in sets]), return_inverse=True)
    weight = np.concatenate([w for _, w in sets])
    total = np.add.reduceat(weight, starts[:-1], dtype=np.float64)
    roots, found, mine = roots.copy(), [], np.zeros(len(names), weight.dtype)
    for i in range(len(sets) - 1):
        open_ = apart[i, i + 1 :] & (roots[i + 1 :] != roots[i])
        if not open_.any():
            continue
        here, rest = slice(starts[i], starts[i + 1]), slice(starts[i + 1], None)
        mine[run[here]] = weight[here]
        common = np.add.reduceat(np.minimum(mine[run[rest]], weight[rest]), starts[i + 1 : -1] - starts[i + 1], dtype=np.float64)
        mine[run[here]] = 0
        for j in i + 1 + np.flatnonzero(open_ & (common / (total[i] + total[i + 1 :] - common) >= SIMILARITY)):
            found.append((i, int(j)))
            roots[roots == roots[j]] = roots[i]
    return found


def _links_in_blocks(texts: DataFrame, distinct: DataFrame, blocks: DataFrame, weights: np.ndarray) -> DataFrame:
    """Links between documents that meet in a block. Two that share several buckets are compared in the first."""

    def linked(rows: list[dict], sets: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
        keys, second = np.array([r["keys"] for r in rows]), np.array([r["second"] for r in rows])
        apart = (second[:, None] != second) | rows[0]["alone"]
        for band in range(rows[0]["band"]):
            apart &= keys[:, band, None] != keys[:, band]
        return [(rows[i][ROW], rows[j][ROW]) for i, j in links_within(sets, np.array([r["root"] for r in rows]), apart)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sets = [], []
        for batch in batches:
            found = []
            for row, (runs, counts) in zip(batch.drop_columns(["text"]).to_pylist(), _runs(batch["text"])):
                if rows and rows[0]["block"] != row["block"]:
                    found += linked(rows, sets)
                    rows, sets = [], []
                rows.append(row)
                sets.append((runs, counts * weights[_cell(runs)]))
            yield pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
        if rows:
            found = linked(rows, sets)
            yield pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    gathered = texts.join(blocks.join(distinct, ROW), ROW).select(ROW, "root", "band", "second", "alone", "block", "keys", "text")
    return gathered.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row of ``docs``: its ``id``, the ``class_id`` of its group (the smallest id in it) and whether it is ``kept``.

    One row of each group is kept, the one with the smallest id. The row key comes along.
    """
    rows = picked(docs, id=id_column, text=text_column)
    texts = rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(ROW, F.concat("text", F.lit(" ")).alias("text"))
    weights = run_weights(texts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [band_keys(runs, counts * weights[_cell(runs)]) for runs, counts in _runs(batch["text"])]
            yield pa.record_batch({ROW: batch[ROW], "digest": batch["digest"], "keys": pa.array(keys, pa.list_(pa.int64()))})

    signed = settled(texts.withColumn("digest", F.md5("text")).select(ROW, "digest", "text").mapInArrow(sign, f"{ROW} long, digest string, keys array<long>"))
    distinct = signed.groupBy("digest").agg(F.min(ROW).alias("first"), F.min_by("keys", ROW).alias("keys"))
    copies = signed.select(ROW, "digest").join(distinct.select("digest", "first"), "digest").where(F.col(ROW) > F.col("first")).select(ROW, "first")
    keyed = distinct.select(F.col("first").alias(ROW), "keys")
    met = settled(_met(keyed))
    pairs = settled(_candidates(met))
    tied = components(_confirmed(texts, pairs, weights))
    blocks = settled(_blocks(met, tied))
    found = groups(rows, copies.union(tied).union(_links_in_blocks(texts, keyed, blocks, weights)))
    return found.withColumnsRenamed({"group_id": "class_id", "first": "kept"})
