"""Exact search against brute force."""

from __future__ import annotations

import numpy as np

from cliniflow.llm.vector_search import top_inner_products


def brute_force(rows, queries, k):
    out = []
    rows = [(i, v) for i, v, *_ in rows if i is not None and v is not None and None not in v]
    for q, x in queries:
        scored = sorted((-sum(a * b for a, b in zip(x, v)), i) for i, v in rows if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    r = np.random.default_rng(3)
    centres = r.integers(-90, 90, (12, 8))
    rows = [(int(i), [int(x) for x in centres[i % 12] + r.integers(-9, 9, 8)]) for i in range(900)]
    rows += [(1000 + i, [5, 5, 5, 5, 5, 5, 5, 5]) for i in range(300)]
    rows += [(2000, None), (2001, [1, None]), (2002, []), (2003, [7] * 3), (2004, [0] * 8),
             (None, [1] * 8), (2005, [2 ** 29] * 8)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "id long, v array<long>, route int")
    asked = [r for r in rows if r[0] is not None and r[1] is not None and None not in r[1]
             and r[0] % 20 == 0 or r[0] in (2002, 2003, 2005, 1299)]
    queries = spark.createDataFrame(asked, "id long, v array<long>")
    found = sorted(tuple(r) for r in top_inner_products(table.repartition(6), queries, 4).collect())
    assert found == brute_force(rows, asked, 4)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "id long, v array<long>")
    assert [tuple(r) for r in top_inner_products(table, table.where("id = 1"), 5).collect()] == [
        (1, 1, 2, 11)]
    assert top_inner_products(table.limit(0), table.limit(0), 5).count() == 0
