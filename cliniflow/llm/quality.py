"""Quality scores from a generalised additive model with pairwise interactions.

The model is a set of lookup tables: one per feature, and one for each of a few feature pairs. They
are learned by boosting in cycles: feature after feature, a shallow tree over the feature's bins is
fitted to what the model still gets wrong and added to its table. A score is a sum of table cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.llm.labelled import SAMPLE_ROWS, is_held_out, labelled_texts
from cliniflow.llm.words import (ASCII_LOWER, IS_SPACE, joined, ngram_hashes, span_hashes,
                                 text_slices, word_spans)

FEATURES = ["log_words", "mean_word_length", "upper_share", "symbol_share", "digit_share",
            "distinct_word_share", "repeated_next_share", "distinct_triple_share",
            "symbol_ending_share", "wordless_share", "log_line_length", "short_word_share"]
BINS, PAIR_BINS, PAIRS = 32, 8, 6

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_ALNUM = _UPPER | _DIGIT | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_SYMBOL = ~_ALNUM & ~IS_SPACE & ~np.isin(_BYTES, list(b".,;:'\"?-()"))


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; texts without words have zeros."""
    data, offsets = joined(texts)
    n = len(texts)
    per_text = lambda flags: np.add.reduceat(flags.astype(np.int64), offsets)
    starts, ends = word_spans(data)
    doc = np.searchsorted(offsets, starts, "right") - 1
    words = span_hashes(ASCII_LOWER[data], starts, ends)
    per_word = lambda flags, of=doc: np.bincount(of, flags, minlength=n)
    count = np.bincount(doc, minlength=n)
    filled, size = np.maximum(count, 1), np.maximum(per_text(~IS_SPACE[data]), 1)

    def distinct(of: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, of))
        of, hashes = of[order], hashes[order]
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
        return np.bincount(of[new], minlength=n) / np.maximum(np.bincount(of, minlength=n), 1)

    repeated = np.zeros(len(doc), bool)
    repeated[1:] = (doc[1:] == doc[:-1]) & (words[1:] == words[:-1])
    letters = np.concatenate(([0], np.cumsum(_ALNUM[data])))
    length = ends - starts
    out = np.stack([
        np.log1p(count), per_word(length) / filled, per_text(_UPPER[data]) / size,
        per_text(_SYMBOL[data]) / size, per_text(_DIGIT[data]) / size, distinct(doc, words),
        per_word(repeated) / filled, distinct(*ngram_hashes(doc, words, 3)),
        per_word(_SYMBOL[data[ends - 1]]) / filled,
        per_word(letters[ends] == letters[starts]) / filled,
        np.log1p(size / np.maximum(per_text(data == 10), 1)), per_word(length <= 3) / filled], 1)
    return np.where(count[:, None] > 0, out, 0.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A regression tree over the cells of a table: the step for every cell, constant per leaf."""
    ridge = 2.0
    best = gradient.sum() ** 2 / (weight.sum() + ridge) + 1e-6
    leaf = np.full(gradient.shape, gradient.sum() / (weight.sum() + ridge))
    if not depth:
        return leaf
    where = None
    for axis in range(gradient.ndim):
        other = tuple(a for a in range(gradient.ndim) if a != axis)
        g, w = (np.cumsum(v.sum(axis=other)) for v in (gradient, weight))
        gain = (g[:-1] ** 2 / (w[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + ridge))
        if len(gain) and gain.max() > best:
            best, where = gain.max(), (axis, int(gain.argmax()) + 1)
    if not where:
        return leaf
    return np.concatenate([_tree(g, w, depth - 1) for g, w in zip(
        np.split(gradient, [where[1]], where[0]), np.split(weight, [where[1]], where[0]))], where[0])


@dataclass
class QualityModel:
    """Cut points per feature, a table per feature and a table per chosen pair."""

    base: float
    cuts: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, features[:, k], "right")
                         for k, c in enumerate(self.cuts)], 1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins, total = self.bins(features), np.full(len(features), self.base)
        for key, table in self.tables.items():
            total += table[_cell(bins, key)]
        return 1 / (1 + np.exp(-total))


def _cell(bins: np.ndarray, key: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    return (bins[:, key[0]],) if len(key) == 1 else tuple(
        bins[:, k] * PAIR_BINS // BINS for k in key)


def fit_model(features: np.ndarray, labels: np.ndarray, rounds: int = 60, rate: float = 0.2
              ) -> QualityModel:
    """Fit the tables; with one label only, or no rows, the score is constant."""
    positive = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(positive / (1 - positive)))
    if not len(labels) or labels.min() == labels.max():
        return QualityModel(base, [np.zeros(0)] * len(FEATURES))
    cuts = [np.unique(np.quantile(f, np.arange(1, BINS) / BINS, method="nearest"))
            for f in features.T]
    model = QualityModel(base, cuts)
    bins, total = model.bins(features), np.full(len(labels), base)

    def sums(key: tuple[int, ...]) -> tuple[tuple, np.ndarray, np.ndarray]:
        cell, shape = _cell(bins, key), (BINS,) if len(key) == 1 else (PAIR_BINS, PAIR_BINS)
        p = 1 / (1 + np.exp(-total))
        flat = np.ravel_multi_index(cell, shape)
        return cell, *(np.bincount(flat, v, minlength=int(np.prod(shape))).reshape(shape)
                       for v in (labels - p, p * (1 - p)))

    def cycle(keys: list[tuple[int, ...]]) -> None:
        nonlocal total
        for _ in range(rounds):
            for key in keys:
                cell, gradient, weight = sums(key)
                step = rate * _tree(gradient, weight, 2)
                model.tables[key] = model.tables.get(key, 0) + step
                total = total + step[cell]

    cycle([(k,) for k in range(features.shape[1])])
    gains = {}
    for key in combinations(range(features.shape[1]), 2):
        _, gradient, weight = sums(key)
        step = _tree(gradient, weight, 2)
        gains[key] = float((step * gradient).sum())
    cycle(sorted(gains, key=lambda k: (-gains[k], k))[:PAIRS])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn ``labels.quality`` from at most ``rows`` labelled texts; only features are gathered."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for i, j in text_slices(texts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels[i:j], pa.int32()),
                     pa.array(list(text_features(texts[i:j])), pa.list_(pa.float64()))],
                    names=["label", "features"])

    found = (labelled_texts(docs, labels, "quality", rows)
             .mapInArrow(describe, "label int, features array<double>").toArrow())
    features = np.array(found["features"].to_pylist()).reshape(-1, len(FEATURES))
    labels = found["label"].to_numpy().astype(float)
    order = np.lexsort((*features.T, labels))
    return fit_model(features[order], labels[order])


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the probability, 0 to 1, that each whole text is of good quality.

    A null text scores like an empty one. All rows and columns stay; a column that is already named
    ``column`` is replaced.
    """
    docs = docs.drop(column)
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index("text")).to_pylist()
            scores = [model.scores(text_features(texts[i:j]))
                      for i, j in text_slices(texts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=[*names, column])

    return docs.mapInArrow(score, docs.withColumn(column, F.lit(0.0)).schema)


def document_quality_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Quality score of every document, learned from labels that are not held out."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = fit_quality(docs, spark.read.parquet(f"{tables_root}/labels.parquet"))
    return with_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
