"""Toxicity scores from a weighted lexicon, matched in folded text with an Aho-Corasick automaton.

Folding undoes common disguises: look-alike letters of other scripts, and digits or signs in place
of letters. The lexicon holds whole words and word beginnings, which cover a word's endings as well.
It is learned from labelled texts, along with exception phrases in which a term is harmless.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.llm.labelled import SAMPLE_ROWS, is_held_out, labelled_texts
from cliniflow.session import stored

# Letters that look like the Latin letters above them, Cyrillic and Greek.
_LATIN = "abcehikmnopstuxyjv" + "abehikmnoptuxyv"
_ALIKE = "авсенікмпорѕтихујѵ" + "αβεηικмηορτυχγν"
# Digits and signs written in place of letters.
_SIGNS = dict(zip("013457@$", "oieastas"))

#: Lengths of word beginnings. Whole words are terms at any length.
MIN_TERM, MAX_TERM = 4, 12
#: A term needs this many toxic texts, and to be this much likelier in them than in clean texts.
MIN_TEXTS, MIN_LIFT = 5, 6.0
#: How many terms of a toxic text are looked for.
EXPLAINED = 4


def _folding() -> dict[int, str]:
    table = {c: " " for c in range(128) if not chr(c).isalnum()}
    # Full-width letters, and characters that do not show.
    table |= {0xFF41 + k: chr(97 + k) for k in range(26)}
    table |= {c: "" for c in [0xAD, *range(0x200B, 0x200E), 0x2060]}
    table |= {ord(a): latin for a, latin in zip(_ALIKE, _LATIN)}
    return table | {ord(sign): letter for sign, letter in _SIGNS.items()}


_FOLD = _folding()


def fold(text: str | None) -> str:
    """Lower-case text in plain letters, other characters as spaces, with a space at both ends."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass
class ToxicityModel:
    """Term weights, exception phrases and the two coefficients and offset of the score."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    coefficients: tuple[float, float, float] = (0.0, 0.0, -3.0)

    def automaton(self):
        """Word beginnings and whole phrases in one automaton; None when there is no term."""
        import ahocorasick

        if not self.terms:
            return None
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(" " + term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        found.make_automaton()
        return found

    def measures(self, automaton, text: str | None) -> tuple[float, float]:
        """Total weight of the terms outside exception phrases, and weight per 100 words; in logs."""
        folded = fold(text)
        hits = list(automaton.iter(folded)) if automaton else []
        if not hits:
            return 0.0, 0.0
        # From the last hit to the first, the phrases seen so far all end at the hit or after it.
        # One of them covers the hit if the earliest to start does.
        total, phrase = 0.0, len(folded)
        for end, (n, weight) in sorted(hits, key=lambda h: (-h[0], h[1][1] is not None)):
            if weight is None:
                phrase = min(phrase, end - n)
            elif end - n + 1 < phrase:
                total += weight
        return float(np.log1p(total)), float(np.log1p(100 * total / len(folded.split())))

    def score(self, measures: tuple[float, float]) -> float:
        a, b, c = self.coefficients
        return float(1 / (1 + np.exp(-(a * measures[0] + b * measures[1] + c))))


def _terms(word: str) -> list[str]:
    """The word's beginnings, and the word itself with the space that ends it."""
    return [word[:n] for n in range(MIN_TERM, min(len(word), MAX_TERM) + 1)] + [word + " "]


def _term_counts(sample: DataFrame) -> DataFrame:
    """Terms with the number of toxic and clean texts holding a word that they match."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                (toxic if label else clean).update(set(fold(text).split()))
        words = list(toxic | clean)
        for i in range(0, len(words), 50_000):
            part = words[i:i + 50_000]
            yield pa.RecordBatch.from_pydict({"word": pa.array(part, pa.string()),
                                              "toxic": [toxic[w] for w in part],
                                              "clean": [clean[w] for w in part]})

    words = (sample.mapInArrow(count, "word string, toxic long, clean long").groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    beginnings = F.when(F.length("word") >= MIN_TERM, F.transform(
        F.sequence(F.lit(MIN_TERM), F.least(F.length("word"), F.lit(MAX_TERM))),
        lambda n: F.substring("word", 1, n))).otherwise(F.array())
    terms = F.concat(beginnings, F.array(F.concat("word", F.lit(" "))))
    return (words.select("toxic", "clean", F.explode(terms).alias("term")).groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _choose(weights: dict[str, float], texts: list[list[str]]) -> dict[str, float]:
    """Terms that explain the toxic texts: always the one with most weight over the open texts.

    A text stays open until ``EXPLAINED`` of its terms are chosen. Words that merely occur in toxic
    texts, such as those of a text with many copies, explain nothing once the real terms are chosen.
    """
    holds: dict[str, set[int]] = {}
    for i, terms in enumerate(texts):
        for term in terms:
            holds.setdefault(term, set()).add(i)

    def rank(term: str) -> tuple[float, int, str]:
        return -len(holds[term]) * weights[term], -len(term), term

    open_for = [EXPLAINED] * len(texts)
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    # A term only loses texts as others are chosen, so the first whose rank still holds is the best.
    ranked = [rank(term) for term in holds]
    heapq.heapify(ranked)
    while ranked:
        seen = heapq.heappop(ranked)
        best = seen[-1]
        # Beginnings and continuations of a chosen term say the same thing again.
        shorter = {best[:n] for n in range(MIN_TERM, min(len(best), MAX_TERM + 1))}
        if best in beginnings or shorter & chosen.keys():
            continue
        holds[best] = {i for i in holds[best] if open_for[i]}
        if len(holds[best]) < MIN_TEXTS:
            continue
        if (now := rank(best)) != seen:
            heapq.heappush(ranked, now)
            continue
        chosen[best] = weights[best]
        beginnings |= shorter
        for i in holds[best]:
            open_for[i] -= 1
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Ridge-penalised logistic regression by Newton's method; the coefficients stay positive."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.array([0.0, 0.0, -1.0]), np.diag([0.1, 0.1, 0.01])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return max(w[0], 0.0), max(w[1], 0.0), w[2]


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn ``labels.toxic`` from at most ``rows`` labelled texts.

    Without toxic texts the lexicon is empty and every text scores low. What reaches the driver is
    bounded by the sample. Repeated rows of a labelled document count once each.
    """
    sample = stored(labelled_texts(docs, labels, "toxic", rows), "toxicity")
    texts = dict(sample.groupBy("label").count().collect())
    lift = ((F.col("toxic") + 0.5) / (texts.get(1, 0) + 1)
            / ((F.col("clean") + 0.5) / (texts.get(0, 0) + 1)))
    best = (_term_counts(sample).where((F.col("toxic") >= MIN_TEXTS) & (lift >= MIN_LIFT))
            .select("term", F.log(lift).alias("weight")).collect())
    candidates = {r["term"]: r["weight"] for r in best}
    if not candidates:
        return ToxicityModel()

    def toxic_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({term for w in set(fold(t).split()) for term in _terms(w)}
                            & candidates.keys()) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"terms": pa.array(found, pa.list_(pa.string()))})

    texts = sample.where("label = 1").select("text").mapInArrow(toxic_terms, "terms array<string>")
    model = ToxicityModel(_choose(candidates, [r["terms"] for r in texts.collect()]))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = []
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                folded = fold(text)
                own = set()
                for end, (n, _) in automaton.iter(folded) if automaton else ():
                    before = folded[:end - n].split()[-1:] if end - n < 200 else (
                        folded[end - n - 200:end - n].split()[-1:])
                    after = folded[end - n + 1:end + 200].split()[:2]
                    own |= {" ".join(after[:1]), " ".join(after), " ".join(before + after[:1])}
                found += [(phrase, label) for phrase in own]
            yield pa.RecordBatch.from_pydict({"phrase": pa.array([f[0] for f in found], pa.string()),
                                              "label": pa.array([f[1] for f in found], pa.int64())})

    harmless = (sample.mapInArrow(phrases, "phrase string, label long").groupBy("phrase")
                .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
                .where("n - toxic >= 2 and toxic * 4 <= n").select("phrase").collect())
    model.exceptions = [r["phrase"] for r in harmless]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [model.measures(automaton, t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.float64()),
                 pa.array([f[1] for f in found], pa.float64()), batch.column(1)],
                names=["total", "density", "label"])

    found = sample.mapInArrow(measure, "total double, density double, label int").toArrow()
    total, density, label = (c.to_numpy().astype(float) for c in found.columns)
    order = np.lexsort((label, density, total))
    model.coefficients = _logistic(np.column_stack([total, density])[order], label[order])
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``doc_id`` and the probability, 0 to 1, that each whole text is toxic.

    Null and empty texts score as texts without any term. Repeated rows and rows without an id are
    scored like all others. Other columns are left out.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            scores = [model.score(model.measures(automaton, t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", column])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, f"doc_id long, `{column}` double")


def document_toxicity_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Toxicity score of every document, learned from labels that are not held out."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_root}/labels.parquet"))
    return with_toxicity(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))
