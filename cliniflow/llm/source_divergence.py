"""How far the sources of each language differ in the words they use.

Term counts of every (language, source) group become smoothed shares in parts per billion. The
comparison of all groups with all others over all terms is a cube, cut along its three axes: a task
owns one cell (group block, group block, term block), gets the two slices of shares it needs, and
returns partial divergences, which are summed along the term axis. No task holds a whole group, a
whole vocabulary or all pairs, whatever their number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cliniflow.llm.terms import LETTERS, term_runs
from cliniflow.session import stored

#: Groups and terms along one side of a cell. A cell holds at most about 2 * 32 * 8,192 shares.
BLOCK_GROUPS = 32
BLOCK_TERMS = 8_192
#: A task hands its counts on when they reach about this many entries.
HELD_COUNTS = 400_000


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: occurrences and documents of each term by language and source.

    Each group also gets a row for the empty term, so that groups without terms are kept.
    """
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, spread) in held.items():
            for at in range(0, len(terms := list(counts)), 50_000):
                part = terms[at:at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()),
                     pa.array([source] * len(part), pa.string()),
                     pa.array(part, pa.binary()).cast(pa.string()),
                     pa.array([counts[t] for t in part], pa.int64()),
                     pa.array([spread[t] for t in part], pa.int64())],
                    names=["lang", "source", "term", "count", "spread"])
        held.clear()

    read = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (lang, source) not in held:
                held[lang, source] = Counter({b"": 0}), Counter()
            counts, spread = held[lang, source]
            seen: set[bytes] = set()
            for terms in term_runs(text, LETTERS):
                counts.update(terms)
                seen.update(terms)
            spread.update(seen)
            read += len(text)
            if read > 4_000_000:
                read = 0
                if sum(len(c) for c, _ in held.values()) > HELD_COUNTS:
                    yield from rows()
    yield from rows()


def _share(count: str, total: str, terms: str) -> Column:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), by long division, three digits at a time.

    This is exact for totals up to 9 * 10^15, where a plain product would overflow.
    """
    divisor = F.greatest(F.col(total) + 2 * F.col(terms), F.lit(1).cast("long"))
    rest, share = F.col(count) + 2, F.lit(1).cast("long")
    for unit in (1_000_000, 1_000, 1):
        share = share + F.call_function("div", rest * 1000, divisor) * unit
        rest = rest * 1000 % divisor
    return share


def kept_terms(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Occurrences of each term in every (language, source) group of ``docs``.

    Kept are terms in at least ``min_documents`` documents of their language. Null ``lang``,
    ``source`` and ``text`` count as empty; repeated rows count as documents of their own. Returns
    ``lang``, ``source``, ``term``, ``count``, ``lang_count`` (in the whole language) and ``first``
    (1 in one row per language and term, else 0). Each group also has a row for the empty term with
    count 0.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                          for c in ("lang", "source", "text")))
    term = Window.partitionBy("lang", "term")
    return (texts.mapInArrow(_counts, "lang string, source string, term string, count long, spread long")
            .repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("count").alias("count"), F.sum("spread").alias("spread"))
            .withColumn("lang_spread", F.sum("spread").over(term))
            .where((F.col("lang_spread") >= min_documents) | (F.col("term") == ""))
            .select("lang", "source", "term", "count", F.sum("count").over(term).alias("lang_count"),
                    ((F.min("source").over(term) == F.col("source")) & (F.col("term") != ""))
                    .cast("long").alias("first")))


def _cell(cell: pa.Table) -> pa.Table:
    """Partial divergences between the groups of two blocks over one block of terms.

    Rows without a term name the groups; a term without a row has the share ``unseen`` of its group.
    """
    named = cell.filter(pa.compute.is_null(cell["term"])).to_pydict()
    n_terms, lang = named["block_terms"][0], named["lang"][0]
    one_block = named["low"][0] == named["high"][0]
    group = {source: i for i, source in enumerate(named["source"])}
    unseen = np.array(named["unseen"], np.int64)
    side = np.array(named["group_block"], np.int64)

    found = cell.filter(pa.compute.is_valid(cell["term"]))
    terms = found["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(unseen[:, None], len(terms.dictionary), axis=1)
    rows = pa.compute.index_in(found["source"], pa.array(list(group), pa.string())).to_numpy()
    shares[rows, terms.indices.to_numpy(zero_copy_only=False)] = found["share"].to_numpy()

    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // (p + q)

    sources, left, right, value = list(group), [], [], []
    for i in range(len(sources)):
        others = np.arange(i + 1, len(side)) if one_block else np.flatnonzero(side > side[i])
        total = (divergence(shares[i], shares[others]).sum(axis=1)
                 + (n_terms - shares.shape[1]) * divergence(unseen[i], unseen[others]))
        left += [sources[i]] * len(others)
        right += [sources[j] for j in others]
        value.append(total)
    return pa.table({"lang": pa.array([lang] * len(left), pa.string()),
                     "source": pa.array(left, pa.string()), "item": pa.array(right, pa.string()),
                     "value": pa.array(np.concatenate(value), pa.int64())})


def source_divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Divergence of every source from the others of its language, and the terms that set it apart.

    ``docs`` has ``lang``, ``source`` and ``text``; other columns are ignored (see ``kept_terms``
    for nulls and repeated rows). With p and q the shares of a term in two groups, a term adds
    floor((p - q)^2 / (p + q)). Rows with ``part`` 'pair' give the sum over all kept terms for each
    other source (``item``); rows with ``part`` 'term' give the ``top_terms`` terms that the source
    uses more than its language does. ``rank`` counts from the largest ``value`` down, ties in byte
    order. An empty table gives no rows.
    """
    terms = stored(kept_terms(docs, min_documents), "divergence")
    langs = terms.groupBy("lang").agg(
        F.sum("first").alias("terms"), F.sum("count").alias("lang_total"),
        F.sum((F.col("term") == "").cast("long")).alias("groups"))
    langs = stored(langs.withColumn("term_blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)))
                   .withColumn("group_blocks", F.ceil(F.col("groups") / BLOCK_GROUPS)), "divergence")
    groups = stored(terms.groupBy("lang", "source").agg(F.sum("count").alias("total")).join(langs, "lang")
                    .withColumn("none", F.lit(0).cast("long"))
                    .withColumn("unseen", _share("none", "total", "terms"))
                    .withColumn("group_block", F.pmod(F.xxhash64("source"), "group_blocks")), "divergence")
    shares = (terms.where("term != ''").join(groups, ["lang", "source"])
              .withColumn("share", _share("count", "total", "terms"))
              .withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks")))

    block_terms = (terms.where("first = 1").join(langs, "lang")
                   .groupBy("lang", F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block"))
                   .agg(F.count(F.lit(1)).alias("block_terms")))
    names = (groups.withColumn("term_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)))
             .join(block_terms, ["lang", "term_block"], "left").na.fill(0, ["block_terms"])
             .withColumn("term", F.lit(None).cast("string")).withColumn("share", F.col("unseen")))
    columns = ["lang", "source", "group_block", "group_blocks", "term_block", "term", "share", "unseen",
               "block_terms"]
    slices = names.select(columns).unionByName(
        shares.withColumn("block_terms", F.lit(None).cast("long")).select(columns))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("group_blocks") - 1))
    pairs = (slices.withColumn("other", other)
             .withColumn("low", F.least("group_block", "other"))
             .withColumn("high", F.greatest("group_block", "other"))
             .groupBy("lang", "low", "high", "term_block")
             .applyInArrow(_cell, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    ends = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = pairs.select("lang", "value", F.explode(ends).alias("ends")).select(
        "lang", "ends.source", F.lit("pair").alias("part"), "ends.item", "value")

    q = _share("lang_count", "lang_total", "terms")
    marking = (shares.withColumn("usual", q).where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("((share - usual) * (share - usual)) div (share + usual)").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        marking.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))


def source_divergence_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Divergence of the sources of ``documents`` within each language."""
    return source_divergence(spark.read.parquet(f"{tables_root}/documents.parquet"))
