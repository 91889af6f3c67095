"""Mix the sources of a corpus to target weights.

Each source gets a target in words. Its documents, in an order set by a hash, form
a stream that is read from the start until the target is met: over again where the
target is above the source's size, and up to a word within one document at the end.

The stream falls into blocks of about ``block_words`` words. How many blocks of
each source go to which output shard is drawn by a splitting tree: the blocks are
halved between the shards again and again, each time by a multivariate
hypergeometric draw, so every shard is a fair sample of the mix and the quotas of
all shards add up exactly. A shard gets its own blocks, disjoint from all others,
and is shuffled by itself.

Only one row per source and per block reaches the Spark driver, and their number is
bounded. Documents without words (also null texts) are never taken.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.rows import ROW, picked, restored, settled, whole

WORD = r"[^\x20\x09-\x0D]+"
#: A mix is set source by source; more sources than this are a mistake in the column chosen.
MAX_SOURCES = 100_000
#: Blocks grow beyond ``block_words`` rather than outnumber this.
MAX_BLOCKS = 100_000


@dataclass(frozen=True)
class MixPlan:
    """``weights`` repeat over the sources in order; no source is taken more than ``max_repeats`` times."""

    weights: tuple[float, ...] = (1, 2, 3)
    max_repeats: int = 3
    block_words: int = 100_000
    shard_words: int = 10_000_000
    seed: int = 17


def source_targets(sizes: list[int], plan: MixPlan) -> list[float]:
    """Words wanted of each source: all words shared by weight, none above ``max_repeats`` times its source's size."""
    weight = np.resize(np.array(plan.weights, float), len(sizes))
    limit = np.array(sizes, float) * plan.max_repeats
    target, free, rest = np.zeros(len(sizes)), np.ones(len(sizes), bool), float(sum(sizes))
    while free.any():
        share = rest * weight / weight[free].sum()
        over = free & (share >= limit)
        if not over.any():
            target[free] = share[free]
            break
        target[over] = limit[over]
        rest -= limit[over].sum()
        free &= ~over
    return target.tolist()


def shard_count(wanted: int, block: int, plan: MixPlan) -> int:
    """How many shards ``wanted`` words make, each with as many blocks of ``block`` words as the plan's sizes give it.

    Blocks of a large corpus are longer than planned, and shards grow with them: a shard of
    few blocks could not hold all sources in their proportion.
    """
    return max(1, wanted // max(plan.shard_words, block * plan.shard_words // plan.block_words))


def shard_quotas(blocks: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), drawn by halving."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards)
    return np.concatenate([shard_quotas(drawn, left, random), shard_quotas(blocks - drawn, shards - left, random)])


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", plan: MixPlan = MixPlan()) -> DataFrame:
    """For each row of ``docs``: ``id``, ``size``, ``source_size``, ``target``, and ``draws``.

    ``draws`` lists what the mix takes of the document, as (``shard``, ``words``):
    one entry for each time, with fewer words than the document has where the
    source's target ends inside it.
    """
    spark = docs.sparkSession
    rows = picked(docs, id=id_column, text=text_column, source=source_column)
    sized = settled(rows.select(ROW, "id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()]
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources in column {source_column}")
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    targets = source_targets([size for _, size in totals], plan)
    words = max(plan.block_words, sum(size for _, size in totals) // MAX_BLOCKS)
    sources = spark.createDataFrame([(k, s, size, t, size // words + 1) for k, ((s, size), t) in enumerate(zip(totals, targets))], "k int, source string, source_size long, target double, blocks long")
    order = F.xxhash64("id", F.lit(plan.seed))
    dealt = sized.join(F.broadcast(sources.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s"))).withColumn("block", F.pmod(order, "blocks"))

    block_sizes = {(k, b): n for k, b, n in dealt.groupBy("k", "block").agg(F.sum("size")).collect()}
    taken, plans = [], []
    for k, ((_, size), target) in enumerate(zip(totals, targets)):
        blocks, wanted, start = size // words + 1, round(target), 0
        full, rest = divmod(wanted, size) if size else (0, 0)
        for b in range(blocks):
            here = block_sizes.get((k, b), 0)
            plans.append((k, b, start, full, rest))
            start += here
        ends = np.cumsum([block_sizes.get((k, b), 0) for b in range(blocks)])
        taken.append(full * blocks + (int(np.searchsorted(ends, rest)) + 1 if rest else 0))
    random = np.random.default_rng(plan.seed)
    shards = shard_count(round(sum(targets)), words, plan)
    bounds = np.cumsum(shard_quotas(np.array(taken or [0]), shards, random), axis=0)
    blocks_of = [size // words + 1 for _, size in totals]
    table = [(k, b, start, full, rest, [int(np.searchsorted(bounds[:, k], p * blocks_of[k] + b, "right")) for p in range(full + (rest > 0))]) for k, b, start, full, rest in plans]
    blocks = spark.createDataFrame(table, "k int, block long, block_start long, full long, rest long, shards array<int>")

    before = Window.partitionBy("k", "block").orderBy(F.xxhash64("id", F.lit(plan.seed + 1)), "id", ROW).rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("end_in_block", F.sum("size").over(before)).join(F.broadcast(blocks), ["k", "block"])
    last = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("block_start") - F.col("end_in_block") + F.col("size")))
    draws = F.transform("shards", lambda shard, time: F.struct(shard.alias("shard"), F.when(time < F.col("full"), F.col("size")).otherwise(last).alias("words")))
    return placed.select(ROW, "id", "size", "source_size", "target", F.filter(draws, lambda d: d["words"] > 0).alias("draws"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is drawn, shard by shard in shuffled order.

    Documents stay whole: the one in which a source's target ends comes in if at least half of it is due.
    """
    draws = mix(docs, id_column, text_column, source_column, plan).select(ROW, "size", F.posexplode("draws").alias("time", "draw")).where(F.col("draw.words") * 2 >= F.col("size"))
    drawn = whole(docs).join(draws, ROW)
    shuffled = drawn.repartition("draw.shard", F.pmod(F.xxhash64(ROW), F.lit(16))).sortWithinPartitions("draw.shard", F.xxhash64(ROW, "time", F.lit(plan.seed)))
    return restored(shuffled, docs)
