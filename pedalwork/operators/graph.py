"""Iterative graph operators on edge DataFrames: PageRank, components, communities.

Each iteration is a join of the current node values with the edges followed by a grouped
aggregate. Global quantities an iteration needs (the rank held by nodes without
out-edges) enter as scalar subqueries, so nothing passes through the driver. Node values
are checkpointed every few iterations to the session's shared checkpoint folder: that
cuts the lineage, keeps plans small and bounds the work a lost executor causes. One small
aggregate per checkpoint tests convergence.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalwork.session import new_work_dir, shared_dir, stored


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-5,
    max_iter: int = 500,
    check_every: int = 4,
) -> DataFrame:
    """PageRank of a weighted directed graph given as ``(src, dst, weight)`` rows.

    Nodes are every ``src`` and ``dst``. A node passes its rank along its out-edges in
    proportion to their weights; a node without out-edges spreads its rank evenly over
    all nodes. Ranks sum to 1. Power iteration stops once the L1 change of one iteration
    guarantees every rank is within ``rel_tol`` (relative) of the fixed point: the
    remaining error is at most ``change * d / (1 - d)`` and no rank is below
    ``(1 - d) / n``. Returns ``(node, rank, in_weight, out_weight)``.
    """
    shared_dir(edges.sparkSession)
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_w = e.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out_weight"))
    in_w = e.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("in_weight"))
    nodes = (
        e.select(F.col("src").alias("node"))
        .union(e.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w, "node", "left")
        .join(in_w, "node", "left")
        .select(
            "node",
            F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
            F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"),
        )
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"), "in_weight", "out_weight")
    tol = rel_tol * (1.0 - damping) ** 2 / (damping * n)
    transitions = (
        e.join(out_w, e["src"] == out_w["node"])
        .select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
        .checkpoint()
    )
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"), "out_weight").checkpoint()
    for i in range(1, max_iter + 1):
        dangling = ranks.agg(F.coalesce(F.sum(F.when(F.col("out_weight") == 0, F.col("rank"))), F.lit(0.0))).scalar()
        flow = (
            transitions.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("flow"))
        )
        teleport = F.lit((1.0 - damping) / n) + F.lit(damping / n) * dangling
        step = (
            ranks.join(flow, "node", "left")
            .select(
                "node",
                (teleport + F.lit(damping) * F.coalesce("flow", F.lit(0.0))).alias("rank"),
                "out_weight",
                F.col("rank").alias("previous"),
            )
            .checkpoint()
        )
        ranks = step.drop("previous")
        if i % check_every == 0 and step.agg(F.sum(F.abs(F.col("rank") - F.col("previous")))).first()[0] < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_iter} rounds")
    return ranks.join(nodes.select("node", "in_weight"), "node").select("node", "rank", "in_weight", "out_weight")


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 1000, check_every: int = 1) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Edges ``(src, dst)`` are read as undirected. Each round, a node takes the smallest
    label among itself and its neighbours; the rounds stop when no label changes (after
    at most the graph's diameter). Returns ``(node, component, component_size)``.
    """
    shared_dir(nodes.sparkSession)
    adj = _undirected(edges).checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    for i in range(1, max_iter + 1):
        offers = adj.join(labels.select(F.col("node").alias("src"), "label"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("label").alias("offer"))
        step = labels.join(offers, "node", "left").select(
            "node",
            F.least("label", F.coalesce("offer", F.col("label"))).alias("label"),
            F.col("label").alias("previous"),
        )
        if i % check_every and i < max_iter:
            labels = step.drop("previous")
            continue
        step = step.checkpoint()
        labels = step.drop("previous")
        if step.filter(F.col("label") != F.col("previous")).isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle within {max_iter} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "component_size")


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Communities whose nodes share more ``(src, dst, weight)`` edges than their sizes suggest.

    Edges are read as undirected; self loops are ignored. Every node begins as a community.
    Each round, a community picks the partner with which merging raises modularity most for
    their sizes. Pairs that pick each other merge, and with them all that picked one of the
    two, if the whole group gains more than the pair. The rounds end when no merge would
    raise modularity, so the result is never worse than one community of all nodes. Every
    round merges at least one pair. Returns ``(node, community, community_size)``; a
    community is named by its smallest node.
    """
    folder = new_work_dir(edges.sparkSession, "communities")
    both = edges.select("src", "dst", "weight").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    # Once communities merge, their rows from a community to itself hold the weight inside.
    links = stored(both.filter("src != dst").groupBy("src", "dst").agg(F.sum("weight").alias("w")), f"{folder}/links-0")
    labels = both.select(F.col("src").alias("node")).filter("node is not null").distinct().withColumn("label", F.col("node"))
    total = float(links.agg(F.sum("w")).first()[0] or 0)
    for number in itertools.count(1):
        merges = stored(_merges(links, total), f"{folder}/merges-{number}")
        if merges.isEmpty():
            break

        def merged(rows: DataFrame, column: str) -> DataFrame:
            joined = rows.join(merges, F.col(column) == F.col("member"), "left")
            return joined.withColumn(column, F.coalesce("head", column)).drop("member", "head")

        joint = merged(merged(links, "src"), "dst").groupBy("src", "dst").agg(F.sum("w").alias("w"))
        links = stored(joint, f"{folder}/links-{number}")
        labels = merged(labels, "label")
        if number % 8 == 0:  # keeps the plan short
            labels = stored(labels, f"{folder}/labels-{number}")
    labels = stored(labels, f"{folder}/labels")
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(counts, "label").select("node", F.col("label").alias("community"), "community_size")


def _merges(links: DataFrame, total: float) -> DataFrame:
    """``(member, head)``: the communities to merge in one round, each group under its smallest."""
    sizes = links.groupBy("src").agg(F.sum("w").cast("double").alias("size"))
    expected = F.col("size") * F.col("other_size")
    gain = F.col("w") / total - expected / total**2
    picks = (
        links.filter("src != dst")
        .join(sizes, "src")
        .join(sizes.select(F.col("src").alias("dst"), F.col("size").alias("other_size")), "dst")
        .filter(gain > 1e-12)
        .groupBy("src", "size")
        .agg(
            F.max(
                F.struct(
                    (gain / F.sqrt(expected)).alias("score"), F.least("src", "dst").alias("low"),
                    F.greatest("src", "dst").alias("high"), gain.alias("gain"),
                )
            ).alias("pick")
        )
        .select("src", "size", "pick.low", "pick.high", "pick.gain")
    )
    pairs = picks.groupBy("low", "high").agg(F.count(F.lit(1)).alias("n"), F.max("gain").alias("pair_gain")).filter("n = 2")
    heads = pairs.select(F.explode(F.array("low", "high")).alias("partner"), F.col("low").alias("head"), "high", "pair_gain")
    partner = F.when(F.col("src") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    members = picks.select("src", "size", partner.alias("partner")).join(heads, "partner")
    ends = members.select("src", "head")
    inside = (
        links.filter("src != dst")
        .join(ends, "src")
        .join(ends.select(F.col("src").alias("dst"), F.col("head").alias("other_head")), "dst")
        .filter("head = other_head")
        .groupBy("head")
        .agg(F.sum("w").alias("inside"))
    )
    shared = F.pow(F.sum("size"), F.lit(2)) - F.sum(F.col("size") * F.col("size"))
    whole = (
        members.groupBy("head").agg(shared.alias("shared"), F.max("pair_gain").alias("pair_gain"))
        .join(inside, "head")
        .select("head", (F.col("inside") / (2 * total) - F.col("shared") / (2 * total**2) > F.col("pair_gain")).alias("whole"))
    )
    return (
        members.join(whole, "head")
        .filter(F.col("whole") | F.col("src").isin(F.col("head"), F.col("high")))
        .select(F.col("src").alias("member"), F.min("src").over(Window.partitionBy("head")).alias("head"))
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """The cheapest way between any two nodes: ``src, dst, cost, n_edges``.

    ``edges`` has ``src, dst, cost`` with a whole ``cost`` above 0, at most one edge per pair and
    direction. Of equally cheap ways the one with fewest edges counts; pairs that no way joins have
    no row. Each round lengthens only those ways that the round before found or made cheaper, and
    only by edges that are still the cheapest way between their ends, since no other edge can be
    part of a cheapest way. So the work shrinks with what is left to improve.
    """
    folder = new_work_dir(edges.sparkSession, "paths")
    ways = edges.where("src <> dst").select("src", "dst", F.struct("cost", F.lit(1).cast("bigint").alias("n_edges")).alias("way"), F.lit(True).alias("new"))
    ways = stored(ways, f"{folder}/ways-0")
    for number in itertools.count(1):
        onward = ways.where("way.n_edges = 1").select(F.col("src").alias("dst"), F.col("dst").alias("next"), F.col("way.cost").alias("more"))
        longer = F.struct((F.col("way.cost") + F.col("more")).alias("cost"), (F.col("way.n_edges") + 1).alias("n_edges"))
        offers = (
            ways.where("new").join(onward, "dst").where("src <> next")
            .groupBy("src", F.col("next").alias("dst")).agg(F.min(longer).alias("offer"))
        )
        better = F.col("offer").isNotNull() & (F.col("way").isNull() | (F.col("offer") < F.col("way")))
        ways = stored(
            ways.drop("new").join(offers, ["src", "dst"], "full")
            .select("src", "dst", F.when(better, F.col("offer")).otherwise(F.col("way")).alias("way"), better.alias("new")),
            f"{folder}/ways-{number}",
        )
        if ways.where("new").isEmpty():
            return ways.select("src", "dst", "way.cost", "way.n_edges")
