"""Personal data against a plain Python search. All addresses and numbers are made up."""

from __future__ import annotations

import re

from cliniflow.llm.personal_data import personal_data, without_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        odd, even = digits[::-2], digits[-2::-2]
        return 12 <= len(digits) <= 19 and (sum(odd) + sum(sum(divmod(2 * d, 10)) for d in even)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text: str | None) -> list[tuple]:
    return sorted(((m.start(), list(PATTERNS).index(k), m.end(), k) for k, p in PATTERNS.items()
                   for m in re.finditer(p, text or "") if valid(k, m[0])))


TEXTS = [
    None, "", "no data here", "𝒳é mail a.b+c@ex-ample.co.uk, then x@y", "a@b.cd_x@e.fg@h.ij",
    "a@b.c.. d@e", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.002.003.0255 1.2.3", "4111 1111 1111 1111",
    "4111-1111-1111-1112 or 4111111111111111 12", "+1 (315) 555-7034 and +49 30 12", "+1+2 345 678 90 12",
    "192.168.0.1+1 315 555 7034@x.y", "0" * 20_000, "a" * 50_000 + "@x", "(" * 3000 + "+1((((",
    "mail me@x.org " * 700, "7 " * 3000, "\n+1 315.555.7034\n5500 0000 0000 0004\n",
]


def test_identifiers_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, start int")
    rows = {r["doc_id"]: r for r in personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert [(s["start"], s["end"], s["kind"]) for s in rows[i]["base"]] == [
            (s, e, k) for s, _, e, k in brute_force(text)], text and text[:60]
        assert not rows[i]["terms"]


def test_disclosing_names_go_and_common_words_stay(spark):
    rows = [f"Plain words number {i}. Nothing to see, This is text" for i in range(60)]
    rows += ["Write to Zebediah at zeb@example.org. This is one way.",
             "Today Zebediah uses zeb@example.org for mail; This is another.",
             "Call +1 (315) 555-7034. This is all.", None]
    docs = spark.createDataFrame([(i, t, -1, "en") for i, t in enumerate(rows)],
                                 "doc_id long, text string, n_chars long, lang string")
    clean = {r["doc_id"]: r for r in without_personal_data(docs).collect()}
    assert docs.columns == list(clean[0].asDict())
    assert clean[60]["text"] == "Write to  at <email>. This is one way."
    assert clean[61]["text"] == "Today  uses <email> for mail; This is another."
    assert clean[62]["text"] == "Call <phone>. This is all."
    assert clean[63]["text"] is None
    assert all(clean[i]["text"] == rows[i] for i in range(60))
    assert clean[62]["n_chars"] == len(clean[62]["text"])


def test_copies_of_a_passage_disclose_nothing(spark):
    docs = spark.createDataFrame([(i, "Ask Zebediah: zeb@example.org") for i in range(5)]
                                 + [(9 + i, "x") for i in range(50)], "doc_id long, text string")
    assert all(not r["terms"] for r in personal_data(docs).collect())


def test_copies_of_one_context_do_not_hide_a_name(spark):
    rows = ["Write to Zebediah at zeb@example.org for more."] * 8 + [
        "Today Zebediah uses zeb@example.org again."] + ["x"] * 991
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r["terms"] for r in personal_data(docs).collect() if r["terms"]}
    assert {i: [(rows[i][s["start"]:s["end"]], s["kind"]) for s in terms]
            for i, terms in found.items()} == {i: [("Zebediah", "name")] for i in range(9)}


def test_a_rare_name_seen_once_goes(spark):
    rows = ["Yesterday Zebediah wrote from zeb@example.org and " + "so " * 16 + "a Quillfeather",
            "it was yesterday", "a Quill"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").union(
        spark.range(3, 10_000).selectExpr("id", "'some words'"))
    found = {r["doc_id"]: r["terms"] for r in personal_data(docs).where("size(terms) > 0").collect()}
    # Yesterday is an ordinary word, and the context ends within the last name.
    assert {i: [rows[i][s["start"]:s["end"]] for s in terms] for i, terms in found.items()} == {
        0: ["Zebediah"]}


def test_a_document_has_the_same_terms_in_small_and_large_tables(spark):
    text = ("Yesterday our friend Zebediah wrote from zeb@example.org about it. " + "So it went on. " * 20
            + "Then Zebediah left.")
    for size in (1, 100, 12_000):
        docs = spark.createDataFrame([(0, text)], "doc_id long, text string").union(
            spark.range(1, size).selectExpr("id", "'some words, yesterday'"))
        terms = personal_data(docs).where("doc_id = 0").first()["terms"]
        assert [text[t["start"]:t["end"]] for t in terms] == ["Zebediah", "Zebediah"]


def test_a_text_full_of_matches(spark):
    docs = spark.createDataFrame([(n, "4111 1111 1111 1111, " + "77, " * n + "me@example.org " * 1_000)
                                  for n in (1, 100_000)], "doc_id long, text string")
    for row in personal_data(docs).collect():
        assert [s["kind"] for s in row["base"]] == ["card"] + ["email"] * 1_000
        assert row["base"][1]["start"] == 21 + 4 * row["doc_id"]


def test_rows_without_id_get_identifiers_only(spark):
    docs = spark.createDataFrame([(None, "our Zebediah: zeb@example.org")] * 2, "doc_id long, text string")
    assert [(len(r["base"]), r["terms"]) for r in personal_data(docs).collect()] == [(1, [])] * 2


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
