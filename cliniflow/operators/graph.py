"""Graph operators over edge tables: connected components and root closure of parent links.

Both run a logarithmic number of DataFrame rounds. Each round is written to the cluster's
checkpoint folder so the plan does not grow with the number of rounds, and each round ends with a
small aggregate that tells whether another round is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliniflow.session import stored


def _cut(df: DataFrame) -> DataFrame:
    return stored(df, "graph")


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.select(F.count(F.lit(1)).alias("n"),
                       F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
    return (row["n"], row["h"])


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node of an undirected graph with the least node of its component.

    ``edges`` has columns ``a`` and ``b`` of one ordered type; a self pair ``(x, x)`` adds a lone node. Uses the
    alternating large-star / small-star rounds (Kiveris et al., 2014), which converge in a
    logarithmic number of rounds. A star's centre keeps only its minimum, computed by a combinable
    ``min``. The minima are stored before they meet the edges again, because adaptive execution
    splits the edges of a hot centre over tasks only when no aggregate feeds the join directly.
    Returns ``node``, ``component``.
    """
    nodes = edges.select(F.col("a").alias("node")).unionByName(
        edges.select(F.col("b").alias("node"))).distinct()
    e = (edges.where(F.col("a") != F.col("b"))
         .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    e = _cut(e)
    previous = _fingerprint(e)
    for _ in range(max_rounds):
        # Large star: every neighbour above u links to the minimum of u's neighbourhood.
        sym = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        m = _cut(sym.groupBy("a").agg(F.min("b").alias("m")))
        large = (sym.join(m, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("m", "a").alias("b")))
        large = _cut(large.where(F.col("a") != F.col("b")).distinct())
        # Small star: u and its lower neighbours link to the least of them.
        oriented = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        ms = _cut(oriented.groupBy("u").agg(F.min("v").alias("m")))
        small = (oriented.join(ms, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .unionByName(ms.select(F.col("u").alias("a"), F.col("m").alias("b"))))
        e = _cut(small.where(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct())
        current = _fingerprint(e)
        if current == previous:
            break
        previous = current
    else:
        raise RuntimeError("connected_components did not converge")
    # At the fixed point every edge joins a node (a) to its component minimum (b).
    labels = e.groupBy("a").agg(F.min("b").alias("component"))
    return (nodes.join(labels, nodes["node"] == labels["a"], "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def root_closure(nodes: DataFrame) -> DataFrame:
    """Root and depth of every node of a parent-link forest, by pointer doubling.

    ``nodes`` has ``node_id`` (unique), ``label`` and ``parent_id`` (NULL for roots) plus a boolean
    ``parent_missing`` for links whose parent does not exist. Returns ``node_id``, ``root_label``
    (the root's label) and ``depth`` (nodes from the node to its root, the root being 1); both are
    NULL for nodes whose path meets a missing parent or a cycle. Paths of any length resolve in
    about log2(n) rounds; a path still unresolved after that many rounds contains a cycle.
    """
    n = nodes.count()
    rounds = max(1, math.ceil(math.log2(max(n, 1)))) + 2
    base = nodes.select(
        "node_id",
        F.when(F.col("parent_id").isNull() & ~F.col("parent_missing"), F.lit(True))
         .when(F.col("parent_missing"), F.lit(True)).otherwise(F.lit(False)).alias("done"),
        F.when(F.col("parent_id").isNull() & ~F.col("parent_missing"), F.col("label"))
         .alias("root_label"),
        F.when(F.col("parent_id").isNull() & ~F.col("parent_missing"), F.lit(1).cast("long"))
         .alias("depth"),
        F.col("parent_id").alias("target"),
        F.lit(1).cast("long").alias("hops"))
    state = _cut(base)
    for _ in range(rounds):
        open_rows = state.where(~F.col("done"))
        if open_rows.isEmpty():
            break
        t = state.select(F.col("node_id").alias("t_id"), F.col("done").alias("t_done"),
                         F.col("root_label").alias("t_root"), F.col("depth").alias("t_depth"),
                         F.col("target").alias("t_target"), F.col("hops").alias("t_hops"))
        j = open_rows.join(t, F.col("target") == F.col("t_id"), "left")
        stepped = j.select(
            "node_id", F.col("t_done").alias("done"),
            F.when(F.col("t_done"), F.col("t_root")).alias("root_label"),
            F.when(F.col("t_done") & F.col("t_root").isNotNull(),
                   F.col("hops") + F.col("t_depth")).alias("depth"),
            F.when(~F.col("t_done"), F.col("t_target")).alias("target"),
            F.when(~F.col("t_done"), F.col("hops") + F.col("t_hops")).otherwise(F.col("hops"))
            .alias("hops"))
        state = _cut(state.where(F.col("done")).unionByName(stepped))
    return state.select("node_id", F.when(F.col("done"), F.col("root_label")).alias("root_label"),
                        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"))
