"""Exact search for the vectors with the highest inner products, over the pages of an M-tree.

The tree has two levels. Its routing objects are a few hundred vectors of the table; every vector
belongs to the nearest one. A routing object's vectors lie in pages, sorted by their distance to it,
and every entry keeps that distance. By the triangle inequality, a query's own distance to the
routing object then bounds its distance to all entries of a page, mostly without computing any.

The search is best first: a query visits the pages of its nearest routing object, which gives it k
good results, and then only those pages elsewhere that could hold better ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cliniflow.session import stored

#: Routing objects, chosen by a hash of the id. They shape the tree; every vector is in it.
ROUTES = 128
#: Entries of a page, and queries that visit pages together.
PAGE_ROWS = 256
#: The vectors of one routing object are spread over so many tasks while pages are built.
SPREAD = 16

_BLOCK = ("route long, ids array<long>, distances array<double>, least array<long>, "
          "vectors binary")
_NO_SCORE = -2 ** 63


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; in floating point where every sum stays exact."""
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * x.shape[1]
    if largest < 2 ** 53:
        return (x.astype(float) @ y.astype(float).T).astype(np.int64)
    return x @ y.T


class _Space:
    """Inner products as distances: one more component gives all vectors the same length.

    A query has 0 there, so its distance to a vector falls as their inner product rises.
    """

    def __init__(self, routes: np.ndarray, longest: int):
        self.routes, self.longest = routes, float(longest)
        self.extra = np.sqrt(np.maximum(self.longest - (routes.astype(float) ** 2).sum(1), 0))

    def distances(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Distance of every vector to every routing object."""
        norm = (vectors.astype(float) ** 2).sum(1)
        extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest - norm, 0))
        squared = ((norm + extra ** 2)[:, None] + self.longest
                   - 2 * (_products(vectors, self.routes) + extra[:, None] * self.extra))
        return np.sqrt(np.maximum(squared, 0))

    def reach(self, vectors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The distance within which a vector scores at least ``scores``, rounding allowed for."""
        total = (vectors.astype(float) ** 2).sum(1) + self.longest
        return np.sqrt(np.maximum(total - 2 * scores, 0) + 1e-9 * total) + 1e-6


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """Rows of ``route, id, distance, least, v`` in blocks of one routing object each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(part: list[tuple]) -> pa.RecordBatch:
            route, ids, distances, least, v = zip(*part)
            return pa.RecordBatch.from_arrays(
                [pa.array(route[:1], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([distances], pa.list_(pa.float64())),
                 pa.array([least], pa.list_(pa.int64())),
                 pa.array([_matrix(v, width).tobytes()], pa.binary())],
                names=["route", "ids", "distances", "least", "vectors"])

        part: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if part and (row[0] != part[0][0] or len(part) >= PAGE_ROWS):
                    yield block(part)
                    part = []
                part.append(row)
        if part:
            yield block(part)

    return (rows.select("route", "id", "distance", "least", "v")
            .repartition("route", F.pmod(F.xxhash64("id"), F.lit(SPREAD)))
            .sortWithinPartitions("route", "distance", "id").mapInArrow(pack, _BLOCK))


def _routed(rows: DataFrame, space: _Space, width: int, query: bool) -> DataFrame:
    """Rows of ``id, v`` with their nearest routing object."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = space.distances(_matrix(batch.column(1).to_pylist(), width), query)
                nearest = distances.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nearest), batch.column(0),
                     pa.array(distances[np.arange(len(nearest)), nearest]),
                     pa.array(np.full(len(nearest), _NO_SCORE)), batch.column(1)],
                    names=["route", "id", "distance", "least", "v"])

    return rows.select("id", "v").mapInArrow(
        route, "route long, id long, distance double, least long, v array<long>")


def _elsewhere(queries: DataFrame, space: _Space, width: int, ranges: np.ndarray) -> DataFrame:
    """A row for every other routing object near which a query may still find better results.

    ``ranges`` holds the least and greatest distance of each routing object's vectors.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                v = _matrix(part.column(4).to_pylist(), width)
                distances, least = space.distances(v, True), part.column(3).to_numpy()
                reach = space.reach(v, least.astype(float))[:, None]
                near = (distances - reach <= ranges[:, 1]) & (distances + reach >= ranges[:, 0])
                near[np.arange(len(v)), part.column(0).to_numpy()] = False
                q, route = np.nonzero(near)
                taken = part.take(pa.array(q))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(route), taken.column(1), pa.array(distances[q, route]),
                     taken.column(3), taken.column(4)],
                    names=["route", "id", "distance", "least", "v"])

    return queries.select("route", "id", "distance", "least", "v").mapInArrow(
        spread, "route long, id long, distance double, least long, v array<long>")


def _visit(queries: DataFrame, pages: DataFrame, space: _Space, width: int, k: int) -> DataFrame:
    """Entries in the pages of each query's ``route`` that may be among its k best.

    ``queries.least`` is a score that k results already reach.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q, v = (np.frombuffer(row[c], np.int64).reshape(-1, width)
                        for c in ("q_vectors", "vectors"))
                near, own = np.array(row["q_distances"]), np.array(row["distances"])
                least = np.array(row["q_least"], np.int64)
                reach = space.reach(q, least.astype(float))
                # Entries are sorted by distance, so those that a query may need are one range.
                first = np.searchsorted(own, near - reach)
                last = np.searchsorted(own, near + reach, "right")
                some = first < last
                if not some.any():
                    continue
                lo, hi = first[some].min(), last[some].max()
                query_ids, ids = np.array(row["q_ids"])[some], np.array(row["ids"])[lo:hi]
                scores = _products(q[some], v[lo:hi])
                scores[query_ids[:, None] == ids] = _NO_SCORE
                wanted = (scores >= least[some][:, None]) & (scores > _NO_SCORE)
                if hi - lo > k:
                    # Ties with the k-th best stay: the smaller id decides between them later.
                    wanted &= scores >= np.partition(scores, -k, axis=1)[:, -k][:, None]
                i, j = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[i]), pa.array(ids[j]), pa.array(scores[i, j])],
                    names=["query_id", "vec_id", "score"])

    asked = _blocks(queries, width).select("route", *[
        F.col(c).alias(f"q_{c}") for c in ("ids", "distances", "least", "vectors")])
    return (pages.select("route", "ids", "distances", "vectors")
            .join(stored(asked, "vector_search"), "route").drop("route")
            .mapInArrow(compare, "query_id long, vec_id long, score long"))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For every query the ``k`` other vectors with the highest inner products, all if fewer.

    Both tables have a unique ``id`` and ``v``, an array of integers; other columns are ignored. A
    query finds every vector but the one with its own id, ties going to the smaller id. Rows with a
    null id or array take no part, nor do arrays that hold nulls. Missing trailing components count
    as zeros. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vectors, queries = (
        t.select(F.col("id").cast("long").alias("id"), F.col("v").cast("array<long>").alias("v"))
        .where(F.col("id").isNotNull() & F.col("v").isNotNull()
               & F.forall("v", lambda x: x.isNotNull())) for t in (vectors, queries))
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k results.
    alike = Window.partitionBy("v").orderBy("id")
    vectors = stored(vectors.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1)
                     .select("id", "v"), "vector_search")
    squares = F.aggregate("v", F.lit(0).cast("long"), lambda a, x: a + x * x)
    width, longest = vectors.select(F.max(F.size("v")), F.max(squares)).first()
    width = max(width or 0, queries.select(F.max(F.size("v"))).first()[0] or 0, 1)
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(ROUTES).select("v").collect()
    space = _Space(_matrix([r["v"] for r in chosen] or [[0]], width), longest or 0)

    pages = stored(_blocks(_routed(vectors, space, width, False), width), "vector_search")
    ranges = np.tile([np.inf, -np.inf], (len(space.routes), 1))
    for route, lo, hi in pages.groupBy("route").agg(
            F.min(F.element_at("distances", 1)), F.max(F.element_at("distances", -1))).collect():
        ranges[route] = lo, hi

    asked = stored(_routed(queries, space, width, True), "vector_search")
    first = stored(_best(_visit(asked, pages, space, width, k), k), "vector_search")
    least = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), "score")
    asked = asked.drop("least").join(least, "id", "left").withColumn(
        "least", F.coalesce("score", F.lit(_NO_SCORE)))
    rest = _visit(_elsewhere(asked, space, width, ranges), pages, space, width, k)
    return _best(first.drop("rank").unionByName(rest), k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """The five best matches in ``embeddings`` for every fiftieth vector, in steps of 1/256."""
    table = spark.read.parquet(f"{tables_root}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    vectors = table.where(F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"))
    return top_inner_products(vectors, vectors.where(F.col("id") % 50 == 0), 5)
