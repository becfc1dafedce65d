"""The best documents for text queries, by exact term weights.

Documents are indexed in shards. A shard is one row with the posting lists of its documents, so it
moves and is lost as a whole, and a search reads the index, never the texts. Within a shard, the
scores from a query's short lists are summed first, into accumulators. These then act as one more
list with a known highest score, and the long lists are only looked up for documents that can still
reach the best found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cliniflow.llm.terms import LETTERS_AND_DIGITS, term_runs
from cliniflow.session import stored

#: A shard ends at about this many characters or this many documents (16-bit places in the lists).
SHARD_CHARS = 8_000_000
SHARD_DOCUMENTS = 1 << 16
#: Lists with at most one in this many of a shard's documents are summed before the others are read.
SHORT = 16
#: Queries are searched for in blocks of about this many terms; a block is sent to all tasks.
BLOCK_TERMS = 500_000
#: The tasks' best documents of a query are merged in this many groups, and then among these.
MERGES = 256

INDEX = """documents long, occurrences long, terms array<string>, holders array<int>, doc_ids binary,
lengths binary, places binary, counts binary, most binary, shortest binary"""


class _Numbers(dict):
    """Numbers every new term in order."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers, ids, places, terms, size = _Numbers(), [], [], [], 0

    def shard() -> pa.RecordBatch:
        place = np.concatenate([np.zeros(0, np.int64), *places])
        term = np.concatenate([np.zeros(0, np.int64), *terms])
        lengths = np.bincount(place, minlength=len(ids))
        posting, counts = np.unique(term * SHARD_DOCUMENTS + place, return_counts=True)
        term, place = np.divmod(posting, SHARD_DOCUMENTS)
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        row = (int((lengths > 0).sum()), int(lengths.sum()), [t.decode("utf-8") for t in numbers],
               np.diff(starts, append=len(term)).astype(np.int32), np.array(ids, "<i8").tobytes(),
               lengths.astype("<i8").tobytes(), place.astype("<u2").tobytes(), counts.astype("<u4").tobytes(),
               (np.maximum.reduceat(counts, starts) if len(starts) else counts).astype("<u4").tobytes(),
               (np.minimum.reduceat(lengths[place], starts) if len(starts) else lengths[:0]).astype("<i8").tobytes())
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32())] + [pa.binary()] * 6
        names = [column.split()[0] for column in INDEX.split(",")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

    for batch in batches:
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            for run in term_runs(text, LETTERS_AND_DIGITS):
                terms.append(np.fromiter(map(numbers.__getitem__, run), np.int64, len(run)))
                places.append(np.full(len(run), len(ids), np.int64))
            ids.append(doc_id)
            size += len(text or "")
            if size >= SHARD_CHARS or len(ids) == SHARD_DOCUMENTS:
                yield shard()
                numbers, ids, places, terms, size = _Numbers(), [], [], [], 0
    if ids:
        yield shard()


def search_index(docs: DataFrame) -> DataFrame:
    """Posting lists of all documents, a row per shard; store it to search it more than once.

    Terms are runs of letters, digits and non-ASCII characters of ``text``, with A-Z in lower case.
    Rows with a null ``doc_id`` are left out, repeated ones count as documents of their own.
    ``documents`` counts those with a term and ``occurrences`` their terms with repeats.
    """
    return (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
            .mapInArrow(_shards, INDEX))


def _saturated(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds per unit of its weight: more for more occurrences, less in long documents."""
    count = count.astype(np.int64)
    return 10**9 * count // (1000 * count + 20 * norm)


class _Shard:
    """One row of the index, ready to be searched for ``terms``."""

    def __init__(self, index: pa.RecordBatch, row: int, terms: pa.Array, documents: int, occurrences: int):
        def numbers(column: str, kind: str) -> np.ndarray:
            return np.frombuffer(index[column][row].as_buffer(), kind)

        def norm(length: np.ndarray) -> np.ndarray:
            return 50 + 50 * length * documents // max(occurrences, 1)

        self.ids = numbers("doc_ids", "<i8")
        self.norms = norm(numbers("lengths", "<i8"))
        self.places, self.counts = numbers("places", "<u2"), numbers("counts", "<u4")
        self.ends = np.cumsum(index["holders"][row].values.to_numpy())
        self.bounds = _saturated(numbers("most", "<u4"), norm(numbers("shortest", "<i8")))
        # Number of each query term in this shard, or -1.
        self.number = pc.fill_null(pc.index_in(terms, value_set=index["terms"][row].values), -1).to_numpy()

    def postings(self, number: int) -> slice:
        return slice(self.ends[number - 1] if number else 0, self.ends[number])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(score, id) of documents that may be among the ``k`` best; none below ``floor``."""
        number = self.number[terms]
        weights, number = weights[number >= 0], number[number >= 0]
        bounds = weights * self.bounds[number]
        if bounds.sum() < floor:
            return bounds[:0], bounds[:0]
        lists = [self.postings(n) for n in number]
        short = np.array([(s.stop - s.start) * SHORT <= len(self.ids) for s in lists], bool)

        summed = np.zeros(len(self.ids), np.int64)
        for i in np.flatnonzero(short):
            at = self.places[lists[i]]
            summed[at] += weights[i] * _saturated(self.counts[lists[i]], self.norms[at])
        long = [i for i in np.argsort(-bounds) if not short[i]]
        # rest[j]: most that the long lists from the j-th on can add.
        rest = np.append(np.cumsum(bounds[long][::-1])[::-1], 0)

        def completed(places: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
            """Add the long lists to the sums, leaving documents out once they can't reach ``floor``."""
            scores = summed[places]
            for j, i in enumerate(long):
                hopeful = scores + rest[j] >= floor
                places, scores = places[hopeful], scores[hopeful]
                held = self.places[lists[i]]
                at = np.minimum(np.searchsorted(held, places), len(held) - 1)
                hit = held[at] == places
                scores[hit] += weights[i] * _saturated(self.counts[lists[i]][at[hit]], self.norms[places[hit]])
            return places[scores >= floor], scores[scores >= floor]

        # The documents with the highest sums raise the floor before all others are looked at.
        hopeful = summed + rest[0] >= floor
        if np.count_nonzero(summed) > k:
            _, scores = completed(np.sort(np.argpartition(-summed, k)[:k]), floor)
            if len(scores) == k:
                floor = max(floor, int(scores.min()))
                hopeful = summed + rest[0] >= floor
        # Without a sum from short lists, a document must be in one of the first long lists.
        held = summed > 0
        for j, i in enumerate(long):
            if rest[j] < floor:
                break
            held[self.places[lists[i]]] = True
        places, scores = completed(np.flatnonzero(hopeful & held), floor)
        return scores, self.ids[places]


def _search(index: DataFrame, queries: list[tuple], documents: int, occurrences: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents for one block of queries: (item_id, terms, weights)."""
    vocabulary: dict[str, int] = {}
    block = [(item, np.array([vocabulary.setdefault(t, len(vocabulary)) for t in terms], np.int64),
              np.array(weights, np.int64)) for item, terms, weights in queries]
    terms = list(vocabulary)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms, pa.string())
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(block)
        for batch in batches:
            for row in range(batch.num_rows):
                shard = _Shard(batch, row, wanted, documents, occurrences)
                for i, (_, numbers, weights) in enumerate(block):
                    scores, ids = found[i]
                    floor = int(scores[-1]) if len(scores) == k else 1
                    more, their_ids = shard.best(numbers, weights, k, floor)
                    if len(more):
                        scores, ids = np.concatenate([scores, more]), np.concatenate([ids, their_ids])
                        first = np.lexsort((ids, -scores))[:k]
                        found[i] = scores[first], ids[first]
        for (item, _, _), (scores, ids) in zip(block, found):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                                             names=["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(*(c.to_pylist() for c in batch.columns)):
            for run in term_runs(text, LETTERS_AND_DIGITS):
                terms = pa.array(list(set(run)), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(terms), pa.int64()), terms],
                                                 names=["item_id", "term"])


def search(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of ``index`` for every row of ``items``.

    ``items`` has ``item_id`` and ``text``; other columns are ignored, as are rows with a null id.
    Rows that repeat an id make one query, and so does a term that an item repeats. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by ``doc_id``. Only
    documents with a score above 0 are found, so an item without terms has none.
    """
    total = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("occurrences"), F.lit(0))).first()
    asked = (items.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL")
             .mapInArrow(_query_terms, "item_id long, term string").distinct())
    holders = (index.select(F.explode(F.arrays_zip("terms", "holders")).alias("list"))
               .select("list.terms", "list.holders").join(asked.select("term").distinct(), F.col("terms") == F.col("term"))
               .groupBy("term").agg(F.sum("holders").alias("holders")))
    queries = stored(asked.join(holders, "term").groupBy("item_id")
                     .agg(F.collect_list(F.struct("term", "holders")).alias("terms")), "search")

    found, block, size = None, [], 0

    def searched() -> DataFrame:
        part = _search(index, block, total[0], total[1], k)
        return part if found is None else found.unionByName(part)

    for item, terms in queries.toLocalIterator():
        block.append((item, [t for t, _ in terms],
                      [math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for _, n in terms]))
        size += len(terms)
        if size >= BLOCK_TERMS:
            found, block, size = searched(), [], 0
    if block or found is None:
        found = searched()
    order = [F.desc("score"), F.col("doc_id")]
    merged = found.withColumn("merge", F.spark_partition_id() % MERGES)
    for keys in (["item_id", "merge"], ["item_id"]):
        merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy(keys).orderBy(order))
                                   ).where(F.col("rank") <= k)
    return merged.select("item_id", "rank", "doc_id", "score")


def ranked_documents_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """The 50 best of all ``documents`` for each item of ``benchmark``."""
    index = stored(search_index(spark.read.parquet(f"{tables_root}/documents.parquet")), "search")
    return search(index, spark.read.parquet(f"{tables_root}/benchmark.parquet"))
