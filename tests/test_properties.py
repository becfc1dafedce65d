"""Property tests over generated rows (NULLs, repeated keys, skewed keys included)."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cliniflow.operators.joins import full_outer_join
from cliniflow.operators.latest import desc, first_per_group
from cliniflow.operators.reshape import unpivot_reported

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
dates = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 5)))
cells = st.sampled_from([None, "", "1.5", "NR", "<LLOQ"])


@SETTINGS
@given(st.lists(st.tuples(keys, dates, st.integers(0, 5)), min_size=1, max_size=40),
       st.integers(1, 5))
def test_latest_per_key_is_a_true_maximum_and_partition_independent(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, d date, i int").repartition(parts)
    got = {r["k"]: (r["d"], r["i"]) for r in
           first_per_group(df, ["k"], [desc("d"), desc("i")]).collect()}
    want = {}
    for k, d, i in rows:
        best = want.get(k)
        rank = (d is not None, d or dt.date.min, i)
        if best is None or rank > (best[0] is not None, best[0] or dt.date.min, best[1]):
            want[k] = (d, i)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 3)), max_size=25),
       st.lists(st.tuples(keys, st.integers(0, 3)), max_size=25))
def test_full_outer_join_loses_no_input_row(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "lk string, lv int")
    right = spark.createDataFrame(right_rows, "rk string, rv int")
    out = full_outer_join(left, right, "lk", "rk").collect()
    left_seen = Counter((r["lk"], r["lv"]) for r in out if r["lv"] is not None)
    right_seen = Counter((r["rk"], r["rv"]) for r in out if r["rv"] is not None)
    assert set(left_seen) == set(Counter(left_rows))
    assert set(right_seen) == set(Counter(right_rows))
    assert all(r["lk"] == r["rk"] for r in out if r["lv"] is not None and r["rv"] is not None)
    assert not any(r["lk"] is None and r["rv"] is not None and r["lv"] is not None for r in out)


@SETTINGS
@given(st.lists(st.tuples(st.text("xyz", min_size=1, max_size=2), cells, cells, cells),
                max_size=30))
def test_unpivot_counts(spark, rows):
    df = spark.createDataFrame(rows, "id string, a string, b string, c string")
    out = unpivot_reported(df, ["id"], ["a", "b", "c"]).collect()
    reported = sum(1 for r in rows for v in r[1:] if v not in (None, ""))
    empty_rows = sum(1 for r in rows if all(v in (None, "") for v in r[1:]))
    assert len(out) == reported + empty_rows
    assert sum(1 for r in out if r["assay"] is None) == empty_rows


scan_times = st.one_of(st.none(), st.sampled_from([dt.datetime(2021, 1, d) for d in (1, 2, 3)]))
inventory_rows = st.tuples(st.sampled_from(["b1", "b2", "b3"]), st.sampled_from(["p/x", "p/y"]),
                           scan_times)


@SETTINGS
@given(st.lists(inventory_rows, max_size=8), st.lists(inventory_rows, max_size=8))
def test_inventory_upsert_is_idempotent_with_one_row_per_barcode(spark, prior_rows, batch_rows):
    from cliniflow.plans import slides

    def frame(rows):
        full = [(path, bc, *([None] * 10), scan, None, None, None, None, None)
                for bc, path, scan in rows]
        return spark.createDataFrame(full, slides.INVENTORY_SCHEMA)

    batch = frame(batch_rows)
    once = slides.merge_inventory(frame(prior_rows), batch).select(*slides.INVENTORY_COLUMNS)
    twice = slides.merge_inventory(once, batch).select(*slides.INVENTORY_COLUMNS)
    first = sorted((r["barcode"], r["file_path"], str(r["scan_date"])) for r in once.collect())
    second = sorted((r["barcode"], r["file_path"], str(r["scan_date"])) for r in twice.collect())
    assert first == second
    assert len({b for b, _, _ in first}) == len(first)
    assert {b for b, _, _ in first} == {r[0] for r in prior_rows + batch_rows}


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("abcdefghij"), st.sampled_from("abcdefghij")),
                min_size=1, max_size=15))
def test_components_equal_union_find(spark, edges):
    from cliniflow.operators.graph import connected_components
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in {x for e in edges for x in e}:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == want


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from("abcdefghij"),
                       st.one_of(st.none(), st.sampled_from("abcdefghijxy")), min_size=1))
def test_root_closure_equals_walking_up(spark, parents):
    from cliniflow.operators.graph import root_closure
    rows = [(n, n.upper(), p if p in parents else None, p is not None and p not in parents)
            for n, p in parents.items()]

    def walk(n):
        seen, depth = set(), 1
        while True:
            if n in seen:
                return (None, None)
            seen.add(n)
            p = parents[n]
            if p is None:
                return (n.upper(), depth)
            if p not in parents:
                return (None, None)
            n, depth = p, depth + 1

    df = spark.createDataFrame(rows, "node_id string, label string, parent_id string, "
                                     "parent_missing boolean")
    got = {r["node_id"]: (r["root_label"], r["depth"]) for r in root_closure(df).collect()}
    assert got == {n: walk(n) for n in parents}
