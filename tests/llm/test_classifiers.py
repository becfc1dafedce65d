"""Learned operators: held-out accuracy on the sample tables, and odd rows. Insults are made up."""

from __future__ import annotations

import math
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from cliniflow.llm.language import document_languages_job, fit_languages, predict_languages
from cliniflow.llm.quality import (FEATURES, document_quality_job, fit_quality, text_features,
                                   with_quality)
from cliniflow.llm.toxicity import (ToxicityModel, document_toxicity_job, fit_toxicity, fold,
                                    with_toxicity)

ODD = [(1, None, 5), (2, "", 5), (3, " \n", 5), (4, "!?", 5), (5, "a", 5), (6, "é" * 300_000, 5),
       (None, "some words", 5), (5, "a", 5)]
ODD_SCHEMA = "doc_id long, text string, score int"


@pytest.mark.parametrize(("job", "label", "positive"), [(document_quality_job, "quality", 0.3),
                                                        (document_toxicity_job, "toxic", 0.5)])
def test_held_out_labels(spark, sf001, job, label, positive):
    found = job(spark, sf001)
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert found.where("score between 0 and 1").where(
        (F.col("predicted") == 1) == (F.col("score") >= positive)).count() == found.count()
    known = found.where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = known.where(F.col(label) == F.col("predicted")).count()
    assert right >= 0.94 * known.count()


def test_held_out_languages(spark, sf001):
    found = document_languages_job(spark, sf001)
    known = found.where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert known.where("lang = lang_pred").count() >= 0.98 * known.count()


def test_odd_rows(spark, sf001):
    docs = spark.createDataFrame(ODD, ODD_SCHEMA)
    known = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    languages = predict_languages(docs, fit_languages(known)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in languages}.items() >= {
        1: "und", 2: "und", 3: "und", 4: "und"}.items()
    scored = with_quality(docs, fit_quality(known, labels)).collect()
    toxic = with_toxicity(docs, fit_toxicity(known, labels)).collect()
    for rows in (languages, scored, toxic):
        assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(ODD, ODD_SCHEMA)
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert {r["lang_pred"] for r in predict_languages(docs, fit_languages(
        docs.withColumn("lang", F.lit(None)))).collect()} == {"und"}
    for rows in (with_quality(docs, fit_quality(docs, labels)).collect(),
                 with_toxicity(docs, fit_toxicity(docs, labels)).collect()):
        assert len(rows) == len(ODD)
    for empty in (with_quality(docs.limit(0), fit_quality(docs, labels)),
                  with_toxicity(docs.limit(0), ToxicityModel())):
        assert empty.count() == 0


def test_folding_and_exceptions():
    assert fold("1D!0T, ѕсum​") == " id oт  scum ".replace("т", "t")
    model = ToxicityModel({"clown": 3.0, "scum ": 3.0}, ["clown fish"], (2.0, 2.0, -5.0))
    automaton = model.automaton()
    score = lambda text: model.score(model.measures(automaton, text))
    assert score("you CL0WNS") > 0.9 and score("a clown fish swims") == score("nothing")
    assert score("scumble") == score("") == score(None)
    assert score("clown") > score("clown " + "word " * 500)


def test_features_of_one_text():
    values = dict(zip(FEATURES, text_features(["Ab ab $$$ c1\nab ab"])[0]))
    assert values["distinct_word_share"] == pytest.approx(3 / 6)
    assert values["repeated_next_share"] == pytest.approx(2 / 6)
    assert values["upper_share"] == pytest.approx(1 / 13)
    assert values["wordless_share"] == pytest.approx(1 / 6)


def test_short_insults_are_learned(spark):
    calm = "the bus was late again and we took a walk along the river"
    docs = spark.createDataFrame([(i, f"you {'zug' if i % 2 else 'dear'} {calm} {i}") for i in range(200)],
                                 "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    model = fit_toxicity(docs, labels)
    assert "zug " in model.terms
    found = {r["doc_id"]: r["score"] for r in with_toxicity(docs, model).collect()}
    assert all((score >= 0.5) == (i % 2 == 1) for i, score in found.items())


def test_terms_in_phrases_equal_a_plain_search():
    draw = random.Random(4)
    model = ToxicityModel({"abba": 1.0, "ba ": 2.0, "bab": 4.0}, ["abba ba", "ba", "ab bab a"])
    automaton = model.automaton()
    for _ in range(300):
        words = " ".join("".join(draw.choices("ab", k=draw.randint(1, 4))) for _ in range(12))
        text = fold(words)
        covered = [(m.start(), m.start() + len(p) + 2) for p in model.exceptions
                   for m in re.finditer(f"(?= {p} )", text)]
        total = sum(w for t, w in model.terms.items() for m in re.finditer(f"(?= {t})", text)
                    if not any(lo <= m.start() and m.start() + 1 + len(t) <= hi for lo, hi in covered))
        assert model.measures(automaton, words)[0] == pytest.approx(math.log1p(total))


def test_long_texts_full_of_terms_take_linear_time():
    model = ToxicityModel({"clown": 1.0}, ["clown fish"])
    automaton = model.automaton()

    def seconds(words: int) -> float:
        text, start = "clown fish clown " * words, time.process_time()
        model.measures(automaton, text)
        return time.process_time() - start

    assert seconds(100_000) < 40 * max(seconds(10_000), 0.005)
