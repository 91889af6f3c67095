"""The zone flow graph: PageRank importance and flow communities.

Trips are first reduced to a weighted edge list, one row per (pickup id,
drop-off id) pair — bounded by the zone count squared, whatever the trip
volume. Iterative algorithms then run as DataFrame joins and aggregates over
that edge list. Each round's state is written as a table under the session's
shared folder (``workspace.materialize``), which keeps the plan (and any
recomputation after a lost executor) to a single round instead of the whole
iteration history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS
from taxilens.workspace import materialize


def flow_edges(trips: DataFrame) -> DataFrame:
    """``src, dst, w``: trips per directed (pickup id, drop-off id) pair, both ids non-NULL, self loops kept."""
    return trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).groupBy(
        F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")
    ).agg(F.count(F.lit(1)).alias("w"))


def flow_nodes(trips: DataFrame) -> DataFrame:
    """``node``: every distinct non-NULL zone id used as pickup or drop-off."""
    ids = trips.select(F.explode(F.array("PULocationID", "DOLocationID")).alias("node"))
    return ids.where(F.col("node").isNotNull()).distinct()


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= DEFAULT_MAX_BROADCAST_ROWS else df


def _relabel(labels: DataFrame, merges: DataFrame, n: int) -> DataFrame:
    """Labels after moving every community in ``merges.label`` to ``merges.merged``."""
    return labels.join(_maybe_broadcast(merges, n), "label", "left").select(
        "node", "k", F.coalesce("merged", "label").alias("label")
    )


# Id of the virtual node that gathers the rank of nodes without out-edges and
# hands it back to every node; zone ids are ``int``, so it never collides.
SINK = -(1 << 40)


def zone_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-8, rounds_per_job: int = 10
) -> DataFrame:
    """PageRank of every zone in the trip flow graph, with exact out- and in-weights.

    ``rank(v) = (1-d)/N + d * (sum_u rank(u) * w(u,v) / out(u) + dangling / N)``
    where ``dangling`` is the rank held by nodes with no out-edges. The
    dangling mass travels through a virtual sink node (dangling → sink with
    weight 1, sink → every node with weight 1/N), so a round is a pure join +
    aggregate with no scalar from the driver, and ``rounds_per_job`` rounds run
    as one Spark job before the state is written out. Rounds stop when no
    rank moves by more than ``tolerance`` relative to its value in a round.
    """
    spark = trips.sparkSession
    edges = materialize(flow_edges(trips), "flow_edges")
    nodes = materialize(flow_nodes(trips), "flow_nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "location_id int, rank double, out_trips bigint, in_trips bigint")
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out_w"))
    in_w = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("in_w"))
    degrees = materialize(
        nodes.join(_maybe_broadcast(out_w, n), "node", "left").join(_maybe_broadcast(in_w, n), "node", "left")
        .select(
            F.col("node").cast("long").alias("node"),
            F.coalesce("out_w", F.lit(0)).cast("bigint").alias("out_w"),
            F.coalesce("in_w", F.lit(0)).cast("bigint").alias("in_w"),
        ),
        "flow_degrees",
    )
    sink = F.lit(SINK).cast("long")
    real_moves = edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"), "w").join(
        _maybe_broadcast(degrees.select(F.col("node").alias("src"), "out_w"), n), "src"
    ).select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    moves = materialize(
        real_moves.withColumn("is_self", F.lit(False))
        .unionByName(degrees.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("is_self")))
        .unionByName(degrees.where(F.col("out_w") == 0).select(F.col("node").alias("src"), sink.alias("dst"), F.lit(1.0).alias("p"), F.lit(False).alias("is_self")))
        .unionByName(degrees.select(sink.alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p"), F.lit(False).alias("is_self")))
        .unionByName(spark.range(1).select(sink.alias("src"), sink.alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("is_self"))),
        "flow_moves",
    )
    # Keep the moves hash-partitioned by destination and cached: a round then
    # broadcasts the (small) rank vector to them and sums per destination
    # without any shuffle of the moves.
    parts = max(1, min(spark.sparkContext.defaultParallelism, n + 1))
    moves = moves.repartition(parts, "dst").persist()
    dangling = degrees.where(F.col("out_w") == 0).count() / n
    ranks = degrees.select("node", F.lit(1.0 / n).alias("rank")).unionByName(
        spark.range(1).select(sink.alias("node"), F.lit(dangling).alias("rank"))
    )
    # Each round shrinks the distance to the fixed point by ``damping``, so this ends.
    while True:
        for _ in range(rounds_per_job):
            step = moves.join(_maybe_broadcast(ranks.select(F.col("node").alias("src"), "rank"), n + 1), "src").groupBy(
                "dst"
            ).agg(
                F.max(F.when(F.col("is_self"), F.col("rank"))).alias("old"),
                F.sum(F.col("rank") * F.col("p")).alias("inflow"),
            ).withColumnRenamed("dst", "node")
            new_rank = F.when(F.col("node") == sink, F.col("inflow")).otherwise(
                F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("inflow")
            )
            ranks = step.select("node", "old", new_rank.alias("rank"))
        ranks = materialize(ranks, "flow_rank_round")
        moved = ranks.where(F.col("node") != sink).agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        ranks = ranks.drop("old")
        if moved is not None and moved <= tolerance:
            break
    moves.unpersist()
    real = ranks.where(F.col("node") != sink)
    total = real.agg(F.sum("rank")).first()[0]
    return real.join(degrees, "node").select(
        F.col("node").cast("int").alias("location_id"),
        (F.col("rank") / F.lit(total)).alias("rank"),
        F.col("out_w").alias("out_trips"),
        F.col("in_w").alias("in_trips"),
    )


def zone_communities(trips: DataFrame) -> DataFrame:
    """Communities of zones with dense mutual trip flow, by greedy modularity merging.

    Edges are made undirected (``w(u,v) = trips u→v + trips v→u``, self loops
    ignored). Every zone starts as its own community. Each round computes,
    for every pair of communities joined by flow, the modularity gain of
    merging them, ``ΔQ ∝ e_AB / 2m - K_A K_B / (2m)²`` (``e_AB`` the flow
    between them, ``K`` their total weights, ``m`` the total edge weight).
    Among partners with a positive gain, every community picks the one with
    the most flow relative to what the two sizes predict, and pairs that pick
    each other merge into the smaller id. Merged pairs are disjoint and each
    has a positive gain, so their gains add up and modularity rises every
    round. Rounds stop when no merge gains; each one merges at least one pair,
    and the flow between merged communities is added up, so the graph shrinks.
    Returns per zone its ``community`` (the smallest
    zone id in it), the community's zone count, the zone's trip weight and
    the share of that weight that stays inside its community.
    """
    directed = materialize(flow_edges(trips), "flow_edges").where(F.col("src") != F.col("dst"))
    both = directed.unionByName(directed.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    undirected = materialize(both.groupBy("src", "dst").agg(F.sum("w").cast("double").alias("w")), "flow_undirected")
    nodes = materialize(flow_nodes(trips), "flow_nodes")
    n = nodes.count()
    degree = undirected.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("k"))
    two_m = undirected.agg(F.sum("w")).first()[0] or 0.0
    labels = materialize(
        nodes.join(_maybe_broadcast(degree, n), "node", "left")
        .select("node", F.coalesce("k", F.lit(0.0)).alias("k"), F.col("node").alias("label")),
        "flow_labels",
    )
    between = undirected.toDF("a", "b", "e")
    while two_m:
        totals = labels.groupBy("label").agg(F.sum("k").alias("weight"))
        gains = (
            between.join(_maybe_broadcast(totals.toDF("a", "ka"), n), "a")
            .join(_maybe_broadcast(totals.toDF("b", "kb"), n), "b")
            .select(
                "a", "b",
                (F.col("e") / F.lit(two_m) - F.col("ka") * F.col("kb") / F.lit(two_m * two_m)).alias("gain"),
                (F.col("e") * F.lit(two_m) / (F.col("ka") * F.col("kb"))).alias("lift"),
            )
            .where(F.col("gain") > 0)
        )
        # Best partner per community: the largest flow relative to what the two
        # sizes predict (so small communities pair up instead of all chasing
        # the busiest one), then the smaller id. Only positive-gain pairs compete.
        best = gains.groupBy("a").agg(F.max(F.struct("lift", (-F.col("b")).alias("neg"))).alias("p")).select(
            "a", (-F.col("p.neg")).alias("b")
        )
        # Both sides of this self-join are the same plan; Spark shuffles it once.
        mutual = best.alias("x").join(best.alias("y"), (F.col("x.a") == F.col("y.b")) & (F.col("x.b") == F.col("y.a")))
        merges = materialize(
            mutual.select(F.col("x.a").alias("label"), F.least(F.col("x.a"), F.col("x.b")).alias("merged")), "flow_merges"
        )
        if merges.limit(1).count() == 0:
            break
        labels = materialize(_relabel(labels, merges, n), "flow_labels")
        small = _maybe_broadcast(merges, n)
        moved = between.join(small.toDF("a", "a2"), "a", "left").join(small.toDF("b", "b2"), "b", "left")
        moved = moved.select(F.coalesce("a2", "a").alias("a"), F.coalesce("b2", "b").alias("b"), "e").where(F.col("a") != F.col("b"))
        between = materialize(moved.groupBy("a", "b").agg(F.sum("e").alias("e")), "flow_between")

    # Name each community by its smallest member id.
    names = labels.groupBy("label").agg(F.min("node").alias("community"), F.count(F.lit(1)).alias("community_zones"))
    member = labels.join(_maybe_broadcast(names, n), "label").select("node", "community", "community_zones")
    side = member.select(F.col("node").alias("dst"), F.col("community").alias("dst_community"))
    weights = (
        undirected.join(_maybe_broadcast(member.select(F.col("node").alias("src"), F.col("community").alias("src_community")), n), "src")
        .join(_maybe_broadcast(side, n), "dst")
        .groupBy(F.col("src").alias("node"))
        .agg(
            F.sum("w").alias("zone_trips"),
            F.sum(F.when(F.col("src_community") == F.col("dst_community"), F.col("w")).otherwise(0)).alias("inside"),
        )
    )
    out = member.join(weights, "node", "left")
    return out.select(
        F.col("node").cast("int").alias("location_id"),
        F.col("community").cast("int"),
        F.col("community_zones").cast("bigint"),
        F.coalesce("zone_trips", F.lit(0)).cast("bigint").alias("zone_trips"),
        F.try_divide(F.col("inside").cast("double"), F.col("zone_trips")).alias("internal_share"),
    )
