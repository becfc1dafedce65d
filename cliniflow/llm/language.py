"""Language identification with bit-sliced Bloom filters of character n-grams.

One table serves all languages: cell i holds one bit per language. An n-gram's few cells, combined
by a bitwise and, give every language whose filter contains it. Per text, the languages' bits are
counted over all n-grams, the expected false positives are taken off, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cliniflow.llm.labelled import SAMPLE_ROWS, is_held_out
from cliniflow.llm.words import joined, mix, text_slices

UNDETERMINED = "und"
NGRAMS_PER_LANGUAGE = 4000
CELLS = 1 << 18
HASHES = 3

# Byte values as they count for n-grams: ASCII letters in lower case, bytes of other characters as
# they are, everything else a space.
_LETTER = np.array([b | 32 if 65 <= (b & ~32) <= 90 or 97 <= b <= 122 else b if b >= 128 else 32
                    for b in range(256)], np.uint8)


def _ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, four bytes as a number) of every n-gram; runs of other characters are a space."""
    data, offsets = joined([" " + t.lower() if t else t for t in texts])
    doc = np.repeat(np.arange(len(texts), dtype=np.int32),
                    np.diff(np.append(offsets, len(data))))
    data = _LETTER[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32) | (doc[1:] != doc[:-1])
    data, doc = data[keep].astype(np.uint32), doc[keep]
    if len(data) < 4:
        return np.zeros(0, np.int32), np.zeros(0, np.uint32)
    codes = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    same = doc[:-3] == doc[3:]
    return doc[:-3][same], codes[same]


def _cells(codes: np.ndarray) -> list[np.ndarray]:
    h = mix(codes.astype(np.uint64) + np.uint64(1))
    return [(h >> np.uint64(20 * k)).astype(np.int64) % CELLS for k in range(HASHES)]


@dataclass
class LanguageModel:
    """``planes[p][cell]`` holds the bits of languages 64 p to 64 p + 63."""

    languages: list[str]
    planes: np.ndarray
    false_positive: np.ndarray

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Corrected number of n-grams per text and language."""
        doc, codes = _ngrams(texts)
        total = np.bincount(doc, minlength=len(texts))
        cells, out = _cells(codes), np.zeros((len(texts), len(self.languages)))
        for p, plane in enumerate(self.planes):
            found = plane[cells[0]]
            for c in cells[1:]:
                found = found & plane[c]
            for k in range(64 * p, min(len(self.languages), 64 * p + 64)):
                bit = (found >> np.uint64(k % 64)).astype(np.uint8) & 1
                out[:, k] = np.bincount(doc, bit, minlength=len(texts))
        return np.maximum(out - total[:, None] * self.false_positive, 0) / (1 - self.false_positive)


def fit_languages(docs: DataFrame, ngrams: int = NGRAMS_PER_LANGUAGE, rows: int = SAMPLE_ROWS
                  ) -> LanguageModel:
    """Learn each language's most frequent n-grams from ``text`` and ``lang`` of ``docs``.

    About ``rows`` documents are read, chosen by a hash of ``doc_id``; all of them if there are
    fewer. Rows without text or language are left out.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    share = rows / max(rows, known.select("lang").count())
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = (c.to_pylist() for c in batch.columns)
            for i, j in text_slices(texts):
                names, index = np.unique(np.array(langs[i:j], object).astype(str),
                                         return_inverse=True)
                doc, codes = _ngrams(texts[i:j])
                key, n = np.unique(index[doc].astype(np.uint64) << np.uint64(32) | codes,
                                   return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array(names[(key >> np.uint64(32)).astype(int)], pa.string()),
                    "code": (key & np.uint64(0xFFFFFFFF)).astype(np.int64), "n": n})

    counted = (sample.select("text", "lang").mapInArrow(count, "lang string, code long, n long")
               .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = (counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= ngrams)
           .select("lang", "code").toArrow())
    names = np.array(top["lang"].to_pylist(), object)
    codes = top["code"].to_numpy().astype(np.uint32)
    languages = sorted(set(names))
    planes = np.zeros((-(-len(languages) // 64), CELLS), np.uint64)
    false_positive = np.zeros(len(languages))
    for k, language in enumerate(languages):
        bit = np.uint64(1 << k % 64)
        for cells in _cells(codes[names == language]):
            planes[k // 64, cells] |= bit
        false_positive[k] = np.mean((planes[k // 64] & bit) > 0) ** HASHES
    return LanguageModel(languages, planes, false_positive)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the winner's share of all languages' counts. A text that is null or has no letter
    is ``und`` with score 0, as is every text when nothing could be learned. A text whose n-grams
    no language knows goes to the first language, with score 0. Ties go to the first language in
    order of name. Other columns are ignored; every row is kept.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            for i, j in text_slices(texts):
                part = texts[i:j]
                lettered = [bool(t) and any(map(str.isalpha, t)) for t in part]
                if model.languages:
                    counts = model.counts(part)
                    best = counts.argmax(axis=1)
                    score = counts[np.arange(j - i), best] / np.maximum(counts.sum(axis=1), 1e-9)
                else:
                    lettered, best, score = [False] * (j - i), [0] * (j - i), [0.0] * (j - i)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[i:j], pa.int64()),
                     pa.array([model.languages[b] if known else UNDETERMINED
                               for b, known in zip(best, lettered)], pa.string()),
                     pa.array([float(s) if known else 0.0 for s, known in zip(score, lettered)],
                              pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    found = predict_languages(docs, fit_languages(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
