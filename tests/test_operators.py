"""Operators against brute-force versions on small hand-made inputs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from cliniflow.operators.graph import connected_components, root_closure
from cliniflow.operators.joins import full_outer_join, join_null_matching, left_join_routing_nulls
from cliniflow.operators.latest import asc, desc, first_per_group
from cliniflow.operators.reshape import unpivot_reported


def test_first_per_group_nulls_and_ties(spark):
    rows = [("a", None, 5, "x"), ("a", "2020-01-02", 1, "y"), ("a", "2020-01-02", 3, "z"),
            ("b", None, 1, "p"), ("b", None, 2, "q"), ("c", "2021-05-05", None, "r")]
    df = spark.createDataFrame(rows, "k string, d string, i int, v string") \
        .withColumn("d", F.to_date("d"))
    got = {r["k"]: r["v"] for r in first_per_group(df, ["k"], [desc("d"), desc("i")]).collect()}
    assert got == {"a": "z", "b": "q", "c": "r"}


def test_first_per_group_mixed_directions(spark):
    rows = [("a", 2, "m"), ("a", 2, "c"), ("a", 1, "a"), ("b", None, "z"), ("b", 0, "y")]
    df = spark.createDataFrame(rows, "k string, n int, s string")
    got = {r["k"]: r["s"] for r in first_per_group(df, ["k"], [desc("n"), asc("s")]).collect()}
    assert got == {"a": "c", "b": "y"}


def test_first_per_group_hot_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}", rnd.randint(0, 50),
             rnd.choice([None, 1, 2, 3])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, a int, b int").repartition(7)
    got = {r["k"]: (r["a"], r["b"]) for r in
           first_per_group(df, ["k"], [desc("a"), asc("b", nulls_last=False)]).collect()}
    want = {}
    for k, group in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        g = list(group)
        best_a = max(r[1] for r in g)
        bs = [r[2] for r in g if r[1] == best_a]
        want[k] = (best_a, None if None in bs else min(bs))
    assert got == want


def test_full_outer_join_null_keys_never_match(spark):
    left = spark.createDataFrame([("1", "l1"), (None, "l2"), ("2", "l3"), ("2", "l4")],
                                 "lk string, lv string")
    right = spark.createDataFrame([("1", "r1"), (None, "r2"), ("3", "r3"), ("2", "r4")],
                                  "rk string, rv string")
    def key(t):
        return tuple("" if x is None else x for x in t)

    got = sorted((tuple(r) for r in full_outer_join(left, right, "lk", "rk").collect()), key=key)
    want = sorted([("1", "l1", "1", "r1"), (None, "l2", None, None), ("2", "l3", "2", "r4"),
                   ("2", "l4", "2", "r4"), (None, None, None, "r2"), (None, None, "3", "r3")],
                  key=key)
    assert got == want


def test_left_join_routing_nulls(spark):
    left = spark.createDataFrame([("a", "x"), (None, "y"), ("a", None)], "k1 string, k2 string")
    right = spark.createDataFrame([("a", "x", 1)], "r1 string, r2 string, v int")
    got = sorted(left_join_routing_nulls(left, right, ["k1", "k2"], ["r1", "r2"])
                 .select("k1", "k2", "v").collect(), key=str)
    assert [tuple(r) for r in got] == sorted([("a", "x", 1), (None, "y", None),
                                              ("a", None, None)], key=str)


def test_unpivot_reported(spark):
    df = spark.createDataFrame([("r1", "1.5", "", None), ("r2", None, "", None),
                                ("r1", "NR", "<LLOQ", "3")], "id string, a string, b string, c string")
    got = sorted((tuple(r) for r in unpivot_reported(df, ["id"], ["a", "b", "c"]).collect()),
                 key=str)
    assert got == sorted([("r1", "a", "1.5"), ("r2", None, None), ("r1", "a", "NR"),
                          ("r1", "b", "<LLOQ"), ("r1", "c", "3")], key=str)


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long chain
    edges += [("solo", "solo")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _components_brute(edges)


def test_root_closure_cycles_and_missing_parents(spark):
    # id, label, parent id, parent missing
    rows = [("r", "R", None, False), ("a", "A", "r", False), ("b", "B", "a", False),
            ("c", "C", "b", False), ("x", "X", None, True), ("y", "Y", "x", False),
            ("p", "P", "q", False), ("q", "Q", "p", False), ("s", "S", "s", False),
            ("t", "T", "p", False)]
    rows += [(f"d{i}", f"D{i}", "r" if i == 0 else f"d{i - 1}", False) for i in range(70)]
    df = spark.createDataFrame(rows, "node_id string, label string, parent_id string, "
                                     "parent_missing boolean")
    got = {r["node_id"]: (r["root_label"], r["depth"]) for r in root_closure(df).collect()}
    assert got["r"] == ("R", 1) and got["a"] == ("R", 2) and got["c"] == ("R", 4)
    assert got["x"] == (None, None) and got["y"] == (None, None)
    for n in "pqst":
        assert got[n] == (None, None)
    assert got["d69"] == ("R", 71)


def test_ordinal_matches_sorted_positions(spark):
    from cliniflow.operators.ordinal import with_ordinal
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 9)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = [(r["k"], r["v"], r["ordinal"]) for r in with_ordinal(df, ["k", "v"], partitions=7)
           .orderBy("ordinal").collect()]
    want = sorted(rows, key=lambda t: (t[0] is not None, t[0] or "", t[1]))
    assert [(k, v) for k, v, _ in got] == want
    assert [o for _, _, o in got] == list(range(len(rows)))


def test_drop_incomplete(spark):
    from cliniflow.operators.columns import drop_incomplete
    df = spark.createDataFrame([("a", 1), (None, 2), ("c", None)], "s string, n int")
    assert [tuple(r) for r in drop_incomplete(df).collect()] == [("a", 1)]
    assert len(drop_incomplete(df, ["s"]).collect()) == 2


def test_ordinals_over_several_ranges_with_ties(spark):
    from cliniflow.operators.ordinal import with_ordinal
    df = spark.range(3_000).selectExpr("if(id % 7 = 0, null, id % 11) AS k", "id % 5 AS v")
    got = with_ordinal(df, [F.col("k").desc_nulls_last(), F.col("v")], partitions=9).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in got] == list(range(3_000))
    keys = [(r["k"] is None, -(r["k"] or 0), r["v"]) for r in got]
    assert keys == sorted(keys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_nulls_match_nulls_and_are_spread(spark, how):
    left = [(None, None, i) for i in range(2_000)] + [("a", None, 1), ("a", 1, 2), ("b", 1, 3), (None, 1, 4)]
    right = [(None, None, "x"), (None, None, "y"), ("a", 1, "z"), (None, 2, "w"), ("c", None, "v")]
    got = join_null_matching(spark.createDataFrame(left, "k string, n int, id int"),
                             spark.createDataFrame(right, "k string, n int, tag string"), ["k", "n"], how)
    want = []
    for row in left:
        tags = [r[2] for r in right if r[:2] == row[:2]]
        if how in ("left_semi", "left_anti"):
            want += [row] if bool(tags) == (how == "left_semi") else []
        else:
            want += [(*row, tag) for tag in tags or ([None] if how == "left" else [])]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_many_null_keys_do_not_gather_in_one_task(spark):
    left = spark.range(8_000).selectExpr("cast(null as string) AS k", "id")
    joined = join_null_matching(left, spark.sql("select cast(null as string) AS k").hint("merge"), ["k"])
    # Rows this few would otherwise be put together again after the shuffle.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in per_task) == 8_000 and max(r["count"] for r in per_task) < 6_000
