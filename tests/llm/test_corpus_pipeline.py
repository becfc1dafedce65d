"""The corpus pipeline over a small corpus with odd rows, made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from cliniflow.llm.words import ngram_hashes, word_hashes


@pytest.mark.parametrize("n", range(1, 9))
def test_texts_shorter_than_a_run_are_one_run(n):
    texts = ["a b c", None, "", "a b c d e f g h", "x"]
    doc, grams = ngram_hashes(*word_hashes(texts[:1]), n)
    assert len(grams) == max(1, 4 - n)
    doc, _ = ngram_hashes(*word_hashes(texts), n)
    assert np.bincount(doc, minlength=5).tolist() == [max(1, 4 - n), 0, 0, 9 - n, 1]


def test_every_stage_takes_effect_and_keeps_odd_rows(spark, scratch):
    draw = random.Random(2)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "ore", "ile", "um", "et")]

    def prose(n):
        return " ".join(" ".join(draw.choices(words, k=9)).capitalize() + "." for _ in range(n))

    question = "Which of the seven old bridges was closed to carts before the river market opened again"
    good = {i: prose(6) for i in range(300)}
    docs = [(i, text, "en", "s") for i, text in good.items()]
    docs += [(1_000 + i, "$$ buy !!! " * 20 + str(i), "en", "s") for i in range(300)]
    docs += [(2_000, good[5], "en", "copy"), (2_001, good[6] + " More.", "en", "near"), (2_002, "a b c", None, None),
             (2_003, None, None, None), (2_004, "", "en", "s"), (2_005, prose(3_000), "en", "long"),
             (2_006, prose(4) + " " + question + ". " + prose(4), "en", "leak"),
             (2_007, prose(5) + " Write to made.up@example.org today.", "en", "mail")]
    labels = [(i, int(i < 1_000), 0) for i, *_ in docs[:600]]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, texts = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, scratch), "pipeline")
        texts[name] = {r["doc_id"]: r["text"] for r in kept.collect()}
        assert kept.columns == ["doc_id", "text", "lang", "source"]
    first, unique, clean, private = texts.values()
    assert len(first.keys() & set(range(1_000, 1_300))) == 0 and first.keys() >= set(good) | {2_005}
    assert {2_000, 2_001}.isdisjoint(unique) and unique.keys() >= set(good)
    assert unique.keys() - clean.keys() == {2_006}
    assert clean.keys() == private.keys() and "example.org" not in private[2_007]

    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p["doc_id"] for p in pieces} == private.keys()
    totals = {}
    for p in pieces:
        totals[p["doc_id"]] = totals.get(p["doc_id"], 0) + p["length"]
    assert totals == {p["doc_id"]: p["doc_tokens"] for p in pieces}
