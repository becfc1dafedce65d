"""Similarity join of documents on the Jaccard similarity of their word n-grams.

The join is exact (64-bit hash collisions aside). Every document is its set of distinct n-grams,
ordered rarest first. Two sets can only reach the threshold when they share an n-gram of their
prefixes, so only prefix n-grams are joined. Length, positional and suffix filters then discard
pairs, and each remaining pair is verified once on the whole sets.

Groups of copies never become all their pairs. Documents with equal sets are one class from the
start. Near copies are first compared with one leader per shared n-gram, the one whose other
n-grams are most common, which is usually the text the copies were made from. Only classes that
these links leave apart are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.llm.words import ngram_hashes, sliced_texts, word_hashes
from cliniflow.operators.graph import connected_components
from cliniflow.session import stored

#: N-gram frequencies are counted in this many cells. Any fixed order of the n-grams gives the same
#: result; the counts only make prefixes rare. The table has this size whatever the input.
FREQUENCY_CELLS = 1 << 18
_SEGMENT = 1 << 14
#: Texts are cut into n-grams in slices of about this many characters, to bound a task's memory.
SLICE_CHARS = 250_000
#: Bits of the parity sketch behind the suffix filter.
PARITY_BITS = 512
#: Bits of the set of document ids that a verification pass needs.
ID_BITS = 1 << 23

_DOCS = "doc_id long, node long, n long, parity array<long>, prefix array<long>"


def _distinct_ngrams(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, n-gram hash), each n-gram once per text, ordered by both."""
    doc, grams = ngram_hashes(*word_hashes(texts), n)
    order = np.lexsort((grams, doc))
    doc, grams = doc[order], grams[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])
    return doc[new], grams[new]


def _cells(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(20)).astype(np.int64) % FREQUENCY_CELLS


def _ngram_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """In how many texts the n-grams of each cell occur, summed over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_CELLS, np.int64)
        for batch in batches:
            for _, _, texts in sliced_texts(batch.column(0), SLICE_CHARS):
                total += np.bincount(_cells(_distinct_ngrams(texts, n)[1]),
                                     minlength=FREQUENCY_CELLS)
        parts = total.reshape(-1, _SEGMENT)
        yield pa.RecordBatch.from_pydict({"segment": pa.array(range(len(parts)), pa.int32()),
                                          "counts": [p.tobytes() for p in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[segment] = total.get(segment, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_pydict({"segment": pa.array(list(total), pa.int32()), "counts":
                                          pa.array([t.tobytes() for t in total.values()],
                                                   pa.binary())})

    schema = "segment int, counts binary"
    rows = (docs.select("text").mapInArrow(count, schema)
            .repartition(FREQUENCY_CELLS // _SEGMENT, "segment").mapInArrow(add, schema).collect())
    return np.concatenate([np.frombuffer(r["counts"], np.int64)
                           for r in sorted(rows, key=lambda r: r["segment"])])


def _prefixes(docs: DataFrame, n: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Per document its set's hash, size, parity sketch and rarest n-grams, rarest first."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies.astype(np.float32))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for i, j, texts in sliced_texts(batch.column(1), SLICE_CHARS):
                doc, grams = _distinct_ngrams(texts, n)
                size = np.bincount(doc, minlength=j - i)
                first = np.cumsum(size) - size
                some = size > 0
                node = np.zeros(j - i, np.uint64)
                node[some] = np.add.reduceat(grams * (grams >> np.uint64(7) | np.uint64(1)),
                                             first[some])
                node ^= size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                bits = np.bincount(doc * PARITY_BITS + (grams % np.uint64(PARITY_BITS))
                                   .astype(np.int64), minlength=(j - i) * PARITY_BITS) & 1
                parity = np.packbits(bits.astype(bool).reshape(j - i, -1), axis=1).view(np.int64)
                order = np.lexsort((grams, shared.value[_cells(grams)], doc))
                # The least overlap that an equally sized partner needs is ceil(percent * size).
                length = np.where(some, size - (size * percent + 99) // 100 + 1, 0)
                position = np.arange(len(doc)) - first[doc]
                prefix = grams[order][position < length[doc]].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[i:j], pa.int64()), pa.array(node.view(np.int64)),
                    pa.array(size, pa.int64()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(j - i + 1) * (PARITY_BITS // 64), pa.int32()),
                        pa.array(parity.ravel())),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32()),
                        pa.array(prefix))], names=["doc_id", "node", "n", "parity", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(describe, _DOCS)


def _lengths_and_positions(percent: int, x: str, y: str) -> Column:
    """The length and positional filters on posting structs ``x`` and ``y``.

    With an overlap o, the similarity is o / (x.n + y.n - o). The joined n-gram stands at position i
    of one prefix and j of the other, so o is at most the smaller of i and j, 1, and what follows the
    n-gram on the shorter side.
    """
    nx, ny, px, py = (F.col(f"{side}.{c}") for c in ("n", "pos") for side in (x, y))
    most = F.least(px, py) + F.least(nx - px, ny - py)
    return ((F.least(nx, ny) * 100 >= F.greatest(nx, ny) * percent)
            & (most * (100 + percent) >= (nx + ny) * percent))


def _parities(percent: int, x: str, y: str) -> Column:
    """The suffix filter: sets differ in at least as many n-grams as their sketches in bits."""
    differing = sum((F.bit_count(F.col(f"{x}.parity")[k].bitwiseXOR(F.col(f"{y}.parity")[k]))
                     for k in range(PARITY_BITS // 64)), F.lit(0))
    return differing * (100 + percent) <= (F.col(f"{x}.n") + F.col(f"{y}.n")) * (100 - percent)


def _slot(column: str) -> Column:
    """Where a document id stands in the bit set: 1 to ``ID_BITS``."""
    return F.pmod(F.xxhash64(column), F.lit(ID_BITS)) + 1


def _within_reach(docs: DataFrame, classes: DataFrame, pairs: DataFrame, n: int, percent: int,
                  parts: int) -> DataFrame:
    """Pairs ``a, b`` of classes that do not differ too much in one of ``parts`` hash ranges.

    Sets reach the threshold when they differ in few enough n-grams. With one part this is the exact
    test; with more it is a filter that moves only a fraction of the sets. Only texts of classes in
    some pair are shuffled: a bit set of fixed size marks their ids.
    """
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = stored(classes.select("node", "doc_id").join(nodes, "node"), "ngram_join")
    slot = _slot("doc_id")
    marks = (wanted.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bits = np.zeros((ID_BITS // 32768, 4096), np.uint8)
    for row in marks:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, position = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            marked = shared.value[bucket - 1, position // 8] >> (position % 8).astype(np.uint8) & 1
            batch = batch.filter(pa.array(marked.astype(bool)))
            ids = batch.column(0).to_pylist()
            for i, j, texts in sliced_texts(batch.column(1), SLICE_CHARS):
                doc, grams = _distinct_ngrams(texts, n)
                size = np.bincount(doc, minlength=j - i)
                near = grams <= np.uint64((2 ** 64 - 1) // parts)
                doc, grams = doc[near], grams[near]
                cut = np.searchsorted(doc, np.arange(j - i + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[i:j], pa.int64()), pa.array(size, pa.int64()),
                     pa.array([grams[s:e].tobytes() for s, e in zip(cut, cut[1:])], pa.binary())],
                    names=["doc_id", "n", "grams"])

    found = (docs.select("doc_id", "text", F.bitmap_bucket_number(slot).alias("bucket"),
                         F.bitmap_bit_position(slot).alias("position"))
             .mapInArrow(sets, "doc_id long, n long, grams binary"))
    found = stored(found.join(wanted, "doc_id").select("node", "n", "grams"), "ngram_join")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for total, x, y in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
                both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)])
                both.sort(kind="stable")
                differing = len(both) - 2 * int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(differing * (100 + percent) <= total * (100 - percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    x, y = (found.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"),
                         F.col("grams").alias(f"grams_{side}")) for side in ("a", "b"))
    return (pairs.join(y, "b").join(x, "a")
            .select("a", "b", F.col("n_a") + F.col("n_b"), "grams_a", "grams_b")
            .mapInArrow(compare, "a long, b long"))


def _links(docs: DataFrame, classes: DataFrame, pairs: DataFrame, n: int, percent: int
           ) -> DataFrame:
    """The pairs whose whole sets reach the threshold; an eighth of the sets rules out most others."""
    for parts in (8, 1):
        pairs = stored(_within_reach(docs, classes, pairs, n, percent, parts), "ngram_join")
    return pairs


def similar_documents(docs: DataFrame, ngram: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that links of at least ``percent`` % Jaccard similarity connect.

    ``docs`` has a unique ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    non-white-space characters with A-Z read as a-z, and a document is its set of distinct
    ``ngram``-word runs. A text with fewer words is one run. A null text, an empty text and one of
    white space only have the empty set and are linked with nothing. Rows without ``doc_id`` are
    left out. Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id`` (the
    smallest ``doc_id`` that links reach, the document's own included).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        F.col("doc_id").isNotNull())
    described = stored(_prefixes(docs, ngram, percent, _ngram_frequencies(docs, ngram)),
                       "ngram_join")
    members = described.select("doc_id", "node", "n")
    classes = stored(described.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"),
        F.first("parity").alias("parity"), F.first("prefix").alias("prefix")), "ngram_join")
    postings = classes.select("node", "n", F.posexplode("prefix").alias("pos", "gram"))
    repeated = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
    shared = stored(postings.join(repeated.select("gram"), "gram"), "ngram_join")
    sketches = classes.select("node", F.struct("n", "parity").alias("set"))

    # One leader per n-gram: the class in whose set it is among the rarest.
    posting = F.struct("pos", "n", "node")
    leaders = stored(shared.groupBy("gram").agg(F.min(posting).alias("y")), "ngram_join")
    pairs = (shared.select("gram", posting.alias("x")).join(leaders, "gram")
             .where((F.col("x.node") != F.col("y.node")) & _lengths_and_positions(percent, "x", "y"))
             .select(F.col("y.node").alias("a"), F.col("x.node").alias("b")).distinct())
    pairs = (pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
             .where(_parities(percent, "x", "y")).select("a", "b"))
    links = _links(docs, classes, stored(pairs, "ngram_join"), ngram, percent)
    groups = stored(connected_components(links), "ngram_join")

    # Classes that the leaders have not connected meet each other.
    part = shared.join(groups, "node", "left").withColumn("part", F.coalesce("component", "node"))
    open_grams = part.groupBy("gram").agg(
        F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi").select("gram")
    apart = stored(part.join(open_grams, "gram").join(classes.select("node", "parity"), "node")
                   .select("gram", F.struct("pos", "n", "node", "parity", "part").alias("set")),
                   "ngram_join")
    rest = (apart.alias("x").join(apart.alias("y"), F.col("x.gram") == F.col("y.gram"))
            .where((F.col("x.set.part") != F.col("y.set.part"))
                   & (F.col("x.set.node") < F.col("y.set.node"))
                   & _lengths_and_positions(percent, "x.set", "y.set")
                   & _parities(percent, "x.set", "y.set"))
            .select(F.col("x.set.node").alias("a"), F.col("y.set.node").alias("b")).distinct())
    links = links.union(_links(docs, classes, stored(rest, "ngram_join"), ngram, percent))

    groups = stored(connected_components(stored(links, "ngram_join")), "ngram_join")
    of_class = classes.select("node", "doc_id").join(groups, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = of_class.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = stored(of_class.join(stored(least, "ngram_join"), "component")
                      .select("node", "component_id"), "ngram_join")
    return (members.join(of_class, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def similar_documents_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of ``documents`` linked by 90 % similarity of their three-word runs."""
    return similar_documents(spark.read.parquet(f"{tables_root}/documents.parquet"), 3, 90)
