"""Benchmark questions in documents: exact, re-parameterised and inconsistent ones."""

from __future__ import annotations

from cliniflow.llm.decontamination import benchmark_matches, without_benchmark

QUESTION = ("On monday Tom has 12 red apples in a small basket and gives 5 apples to his sister "
            "before he walks home with Tom the dog for 3 miles along the river")
OTHER = "Each of the seven planets moves around its own star along a path that is nearly round"


def test_questions_are_found(spark):
    texts = {
        1: f"Some words first. {QUESTION}. And more words after it.",
        2: "x " + QUESTION.replace("Tom", "Anna").replace("12", "31").replace("5", "8"),
        3: QUESTION.upper().replace("ON MONDAY", "on monday"),
        4: "Tom has 12 apples. The sister walks home along the river with a dog for 3 miles.",
        5: None, 6: "", 7: " ".join(QUESTION.split()[:9]), 8: "word " * 50_000 + OTHER,
        9: QUESTION.replace("red apples in a small", "green pears in some large"),
    }
    docs = spark.createDataFrame([*((i, t, 0) for i, t in texts.items()), (None, QUESTION, 0)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, QUESTION), (2, OTHER), (3, None), (4, "too short"), (None, "x")],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in benchmark_matches(docs, items).collect()}
    assert set(found) >= {(1, 1), (2, 1), (8, 2)}
    assert not {d for d, _ in found} & {4, 5, 6, 7}
    assert found[1, 1]["changed"] == 0 and found[2, 1]["changed"] == 3
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in [None, *texts]
                                                     if i not in {d for d, _ in found}}


def test_mixed_up_slots_are_another_text(spark):
    plain = "then {} went to the old market and {} bought bread while {} sold fish to {} again there"
    items = spark.createDataFrame([(1, plain.format(*["Tom"] * 4))], "item_id long, text string")
    docs = spark.createDataFrame([(1, plain.format(*["Eva"] * 4)),
                                  (2, plain.format("Eva", "Ben", "Kim", "Joe"))],
                                 "doc_id long, text string")
    assert [r["doc_id"] for r in benchmark_matches(docs, items).collect()] == [1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    items = docs.selectExpr("doc_id as item_id", "text")
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_short_questions_and_sums_are_found_word_by_word(spark):
    questions = {1: "Why do cats sleep all day long", 2: "12 + 7 = 19 and 3 + 4 = 7 and 5 + 5 = 10 or 8 + 1 = 9",
                 3: "Who am I", 4: "!"}
    texts = {1: "It says: why do cats sleep all day long? Nobody knows.", 2: "Why do dogs sleep all day long",
             3: f"First {questions[2]} and then some more", 4: "13 + 7 = 20 and 3 + 5 = 8 and 6 + 5 = 11 or 8 + 2 = 10",
             5: "who am i", 6: "He asked who am I and went away", 7: "", 8: None, 9: "sleep all day long " * 9}
    docs = spark.createDataFrame([*texts.items(), (5, "who am i")], "doc_id long, text string")
    items = spark.createDataFrame([*questions.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_matches(docs, items).collect()}
    assert found == {(1, 1), (3, 2), (5, 3)}
