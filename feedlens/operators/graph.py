"""Topic co-occurrence graph: edges, connected components and PageRank.

Nodes are topic names; two names are joined by the number of distinct groups
listing both. Pairs are formed within one group's topic set, which is bounded
by the number of distinct topic names, never by the number of rows. Iterative
steps run as DataFrame joins and aggregations, and the shared checkpoint
folder cuts their lineage every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_topic_sets(parsed: DataFrame) -> DataFrame:
    """Per group_id: the union of non-null topic names over its documents."""
    rows = parsed.where(F.col("has_document") & F.col("group_id").isNotNull()
                        & F.col("topic_names").isNotNull())
    names = rows.select("group_id", F.explode("topic_names").alias("name")).where(
        F.col("name").isNotNull()).distinct()
    return names


def cooccurrence_edges(group_names: DataFrame) -> DataFrame:
    """Undirected weighted edges (a < b): groups listing both names."""
    a = group_names.select("group_id", F.col("name").alias("a"))
    b = group_names.select("group_id", F.col("name").alias("b"))
    pairs = a.join(b, "group_id").where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("w"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the least node of its component.

    ``nodes`` has column ``name``; ``edges`` has ``a`` and ``b``. A node without
    edges is its own component.
    """
    labels = component_labels(edges)
    return nodes.join(labels, "name", "left").select("name", F.coalesce("label", "name").alias("label"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``name, label`` for each node on an edge: the least node of its component.

    Each round first links a node's greater neighbours to its least neighbour,
    then its lesser ones, which keeps components whole and turns them into stars
    in a number of rounds that grows with the logarithm of their size. It ends
    when a round changes no edge. Neighbours are never collected, so a node may
    have any number of them, and the least ones are stored before they are joined
    back, so that Spark can split the rows of a node with very many.
    """
    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("n")).select("a", F.least("a", "n").alias("least")).checkpoint()
        up = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
              .distinct().checkpoint())
        least = up.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
        links = (up.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint())
    roots = links.select(F.col("b").alias("name")).distinct()
    return links.select(F.col("a").alias("name"), F.col("b").alias("label")).unionByName(
        roots.withColumn("label", F.col("name")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             check_every: int = 10, max_rounds: int = 100_000) -> DataFrame:
    """Weighted PageRank over an undirected graph; scores sum to 1.

    score(v) = (1-d)/V + d * (sum over neighbours u of score(u) w(u,v) / W(u)
    + mass of nodes without edges / V). Nodes without edges receive no flow,
    so they all hold the same score c, and their mass U*c follows the scalar
    recurrence c' = (1-d)/V + d*U*c/V; each round therefore reads the scores
    once. Scores are checkpointed every ``check_every`` rounds, which is also
    when convergence (no score moved by more than ``tol`` in the last round)
    is tested.
    """
    both = edges.select("a", "b", "w").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    out_w = both.groupBy("a").agg(F.sum("w").alias("total_w"))
    # Each directed edge with the share of its source's score it carries.
    flow = both.join(out_w, "a").select(F.col("a").alias("name"), "b",
                                        (F.col("w") / F.col("total_w")).alias("share"))
    flow = flow.checkpoint()
    nodes = nodes.select("name").distinct().checkpoint()
    n = nodes.count()
    n_unlinked = nodes.join(out_w.withColumnRenamed("a", "name"), "name", "left_anti").count()
    c = 1.0 / n
    scores = nodes.select("name", F.lit(c).alias("score")).checkpoint()
    # One zero row per node, so a node without inflow still gets its score.
    zeros = nodes.select("name", F.lit(0.0).alias("part")).checkpoint()
    base = (1.0 - damping) / n
    for rounds in range(1, max_rounds + 1):
        dangling = n_unlinked * c
        parts = (flow.join(scores, "name")
                 .select(F.col("b").alias("name"), (F.col("score") * F.col("share")).alias("part"))
                 .unionByName(zeros))
        new = parts.groupBy("name").agg(
            (F.lit(base) + F.lit(damping) * (F.sum("part") + F.lit(dangling / n))).alias("score"))
        c = base + damping * dangling / n
        if rounds % check_every == 0:
            new = new.checkpoint()
            delta = (new.join(scores.withColumnRenamed("score", "old"), "name")
                     .agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0])
            scores = new
            if delta is None or delta <= tol:
                return scores.select(F.col("name").alias("topic_name"), "score")
        else:
            scores = new
    raise RuntimeError(f"scores still moved by more than {tol} after {max_rounds} rounds")
