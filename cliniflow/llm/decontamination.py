"""Finding benchmark questions in documents, also with other numbers, names or units filled in.

Texts are reduced to templates: every number, name and unit becomes a placeholder of its type. The
templates' word windows are joined by hash. A question counts as found when a document holds enough
of its windows and fills its slots consistently, so that each value of the question corresponds to
one value of the document. Questions too short for a window, or made of placeholders almost only,
are compared word by word instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.llm.words import (ASCII_LOWER, IS_SPACE, joined, mix, span_hashes,
                                 sliced_texts, word_spans)
from cliniflow.session import stored

WINDOW = 8
#: Texts are cut into windows in slices of about this many characters, to bound a task's memory.
SLICE_CHARS = 250_000
#: Placeholders leave at least this many of a window's words as they are.
MIN_LITERALS = 5
#: Questions with fewer words occur in any text, so only a document that is one of them holds it.
MIN_WORDS = 4
#: Size of the bit set that tells which windows may be a question's, whatever their number.
BITS = 1 << 23

UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound
pounds ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days
week weeks month months year years cent cents dollar dollars euro euros degree degrees percent""".split()

_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_KEPT = IS_SPACE | _DIGIT | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_ENDS_SENTENCE = np.isin(_BYTES, list(b".!?\n"))


def _units() -> np.ndarray:
    data, _ = joined(UNITS)
    return np.sort(span_hashes(data, *word_spans(data)))


_UNIT_HASHES = _units()


def templates(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, template word, word) for every word, both as hashes; punctuation is left out.

    A word with a digit is a number, a known unit after a number is a unit, and a capitalised word
    inside a sentence is a name. Everything else stands for itself in lower case.
    """
    data, offsets = joined(texts)
    kept = _KEPT[data]
    sentence = np.cumsum(_ENDS_SENTENCE[data])[kept]
    place, data = np.flatnonzero(kept), data[kept]
    # Capital letters of the Latin-1 block are two bytes, the second from 0x80 to 0x9E.
    wide = np.zeros(len(data), bool)
    wide[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    upper = _UPPER[data]
    digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
    starts, ends = word_spans(data)
    doc = np.searchsorted(offsets, place[starts], "right") - 1
    words = span_hashes(ASCII_LOWER[data] + 32 * wide.astype(np.uint8), starts, ends)
    last = len(data) - 1
    two = wide[np.minimum(starts + 1, last)]
    capital = (upper[starts] | two) & ~upper[np.minimum(starts + 1 + two, last)]
    inside = np.zeros(len(starts), bool)
    inside[1:] = (doc[1:] == doc[:-1]) & (sentence[starts[1:]] == sentence[starts[:-1]])
    number = digits[ends] > digits[starts]
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & inside[1:]
    unit &= np.isin(words, _UNIT_HASHES)
    template = np.where(number, _NUMBER, np.where(unit, _UNIT,
                                                  np.where(capital & inside, _NAME, words)))
    return doc, template, words


@dataclass
class _Windows:
    """Windows of a list of texts: text index, position of the first word, hash and slot values.

    ``slots`` holds a window's words as they were, and 0 for those that are no placeholder.
    ``words`` is the length of a window compared word by word, and 0 for a template's window.
    """

    doc: np.ndarray
    at: np.ndarray
    hashes: np.ndarray
    slots: np.ndarray
    words: np.ndarray

    def where(self, kept: np.ndarray) -> _Windows:
        return _Windows(*(getattr(self, f.name)[kept] for f in fields(self)))


def _window_hashes(doc: np.ndarray, words: np.ndarray, n: int, seed: int = 0
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``n`` words within one text start, and their hashes."""
    total = max(len(doc) - n + 1, 0)
    hashes = np.full(total, seed, np.uint64)
    for j in range(n):
        hashes = mix(hashes + words[j:total + j])
    whole = np.flatnonzero(doc[n - 1:] == doc[:total])
    return whole, hashes[whole]


def _windows(texts: list[str | None], lengths: Sequence[int] | None) -> _Windows:
    """Template windows of the texts, and word by word those of the given ``lengths``.

    Without ``lengths``, only texts that have no template window are compared word by word, each by
    windows of ``WINDOW`` words or, if it is shorter, as a whole.
    """
    doc, template, words = templates(texts)
    slot = template <= _UNIT
    first = np.searchsorted(doc, np.arange(len(texts)))
    size = np.bincount(doc, minlength=len(texts))
    slots = np.concatenate(([0], np.cumsum(slot)))
    whole, hashes = _window_hashes(doc, template, WINDOW)
    usable = slots[whole + WINDOW] - slots[whole] <= WINDOW - MIN_LITERALS
    whole, hashes = whole[usable], hashes[usable]
    values = np.where(slot, words, np.uint64(0))
    found = [(whole, hashes, values[whole[:, None] + np.arange(WINDOW)], 0)]
    without = np.bincount(doc[whole], minlength=len(texts)) == 0
    for n in range(1, WINDOW + 1) if lengths is None else lengths:
        whole, hashes = _window_hashes(doc, words, n, seed=n)
        own = size[doc[whole]]
        kept = own == n if n < MIN_WORDS else np.ones(len(whole), bool)
        if lengths is None:
            kept = without[doc[whole]] & (np.minimum(own, WINDOW) == n)
        whole, hashes = whole[kept], hashes[kept]
        found.append((whole, hashes, np.zeros((len(whole), WINDOW), np.uint64), n))
    starts = np.concatenate([f[0] for f in found])
    return _Windows(doc[starts], starts - first[doc[starts]], np.concatenate([f[1] for f in found]),
                    np.concatenate([f[2] for f in found]),
                    np.concatenate([np.full(len(f[0]), f[3]) for f in found]))


def _window_table(texts: DataFrame, id_column: str, marked: np.ndarray | None = None,
                  lengths: Sequence[int] | None = None) -> DataFrame:
    """Windows of a table's ``text`` (see ``_windows``); only those in ``marked``, if given."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for i, j, texts in sliced_texts(batch.column(1), SLICE_CHARS):
                found = _windows(texts, lengths)
                if marked is not None:
                    bit = found.hashes % np.uint64(BITS)
                    found = found.where((marked[(bit >> np.uint64(3)).astype(np.int64)]
                                         >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[i:j][found.doc], pa.int64()), pa.array(found.at, pa.int64()),
                     pa.array(found.hashes.view(np.int64)),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(len(found.doc) + 1) * WINDOW, pa.int32()),
                         pa.array(found.slots.ravel().view(np.int64))),
                     pa.array(found.words, pa.int32())],
                    names=[id_column, "at", "window", "slots", "words"])

    return (texts.select(F.col(id_column).cast("long"), "text")
            .where(F.col(id_column).isNotNull() & F.col("text").isNotNull())
            .mapInArrow(cut, f"{id_column} long, at long, window long, slots array<long>, words int"))


def _bit_set(windows: DataFrame) -> np.ndarray:
    """The windows' hashes as a bit set of ``BITS`` bits."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(BITS // 8, np.uint8)
        for batch in batches:
            bit = batch.column(0).to_numpy().view(np.uint64) % np.uint64(BITS)
            np.bitwise_or.at(bits, (bit >> np.uint64(3)).astype(np.int64),
                             np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
        yield pa.RecordBatch.from_pydict({"bits": [bits.tobytes()]})

    total = np.zeros(BITS // 8, np.uint8)
    for row in windows.select("window").coalesce(8).mapInArrow(mark, "bits binary").collect():
        total |= np.frombuffer(row["bits"], np.uint8)
    return total


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Benchmark questions that documents hold.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored, as are rows without an id or text. Returns, per document and question found:
    ``doc_id``, ``item_id``, ``share`` (of the question's windows that the document holds, at least
    ``min_share``), ``slots`` (values that the question fills in) and ``changed`` (those that the
    document fills in differently). Questions with fewer than eight words, or with placeholders
    almost only, are found where the document has the same words; with fewer than ``MIN_WORDS``
    words, only where these are the whole document. A question that two rows repeat is found for
    both; a repeated ``doc_id`` counts as one document.
    """
    items = stored(_window_table(benchmark, "item_id"), "decontamination")
    sizes = items.groupBy("item_id").agg(F.count_distinct("at").alias("windows"))
    lengths = [r["words"] for r in items.where("words > 0").select("words").distinct().collect()]
    found = _window_table(docs, "doc_id", _bit_set(items), lengths)
    matches = stored(found.select("doc_id", "window", F.col("slots").alias("own"))
                     .join(items, "window").select("doc_id", "item_id", "at", "slots", "own")
                     .distinct(), "decontamination")
    held = (matches.groupBy("doc_id", "item_id").agg(F.count_distinct("at").alias("held"))
            .join(sizes, "item_id").select("doc_id", "item_id",
                                           (F.col("held") / F.col("windows")).alias("share"))
            .where(F.col("share") >= min_share))
    pairs = (matches.select("doc_id", "item_id", F.explode(F.arrays_zip("slots", "own")).alias("v"))
             .where("v.slots != 0")
             .groupBy("doc_id", "item_id", F.col("v.slots").alias("value"))
             .agg(F.min("v.own").alias("lo"), F.max("v.own").alias("hi"),
                  F.max((F.col("v.own") == F.col("v.slots")).cast("int")).alias("same")))
    slots = pairs.groupBy("doc_id", "item_id").agg(
        F.count(F.lit(1)).alias("slots"), F.sum(1 - F.col("same")).alias("changed"),
        F.sum(((F.col("lo") != F.col("hi")) & (F.col("same") == 0)).cast("int")).alias("mixed"))
    return (held.join(slots, ["doc_id", "item_id"], "left").na.fill(0, ["slots", "changed", "mixed"])
            .where("mixed * 4 <= slots").select("doc_id", "item_id", "share", "slots", "changed"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark question, all columns as they are."""
    found = stored(benchmark_matches(docs, benchmark, min_share).select("doc_id").distinct(),
                   "decontamination")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Documents of ``documents`` that hold questions of ``benchmark``."""
    return benchmark_matches(spark.read.parquet(f"{tables_root}/documents.parquet"),
                             spark.read.parquet(f"{tables_root}/benchmark.parquet"))
