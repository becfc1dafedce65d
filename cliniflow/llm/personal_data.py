"""Personal data in texts: direct identifiers, and terms that give them away.

Addresses, card and phone numbers are found by their form. Around them, the corpus tells which names
and codes disclose them: a term that occurs in few documents, mostly next to the same identifier,
carries most of the information needed to find it. Such terms are generalised, or removed when they
point to one identifier only. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.session import stored

# A match can only start where a run of its first character class starts, or where the last match
# ended; saying so, and never giving characters back, keeps long runs linear.
_MAIL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Names and codes: words that start with a capital letter or digit.
TERM = r"(?<![\p{L}\p{N}])[\p{Lu}0-9][\p{L}\p{N}]{2,}+"
#: All words that could be a term in another case.
WORD = r"[\p{L}\p{N}]{3,}+"
#: Characters on either side of an identifier in which a term counts as occurring with it.
CONTEXT = 60
#: Contexts count as different when all of so many hash marks of their words differ.
CONTEXT_MARKS = 3
#: A term discloses an identifier when it gives away this share of the identifier's information,
#: seen in at least two different contexts. From the second share on it is removed.
DISCLOSING, IDENTIFYING = 0.8, 0.95
#: What stands before a name: a word that ends in a small letter, so that no sentence starts here.
INSIDE = r"\p{Ll}[,;:]? $"
#: Matches are gathered in blocks of so many, as adding to a list copies it.
BLOCK = 256

SPANS = "array<struct<start:bigint,end:bigint,kind:string>>"


def _matches(text: Column, pattern: str, valid: Callable[[Column], Column] = lambda v: F.lit(True)
             ) -> Column:
    """The ``valid`` of all matches, leftmost and without overlap: start and end in characters, value."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        full = F.size(state["block"]) >= BLOCK
        found = F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")))
        return F.struct(
            end.alias("at"),
            F.when(full, F.concat(state["blocks"], F.array(state["block"])))
            .otherwise(state["blocks"]).alias("blocks"),
            F.concat(F.when(full, empty).otherwise(state["block"]),
                     F.when(piece["value"].isNotNull() & valid(piece["value"]), found)
                     .otherwise(empty)).alias("block"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array(empty).alias("blocks"),
                     empty.alias("block"))
    return F.aggregate(pieces, start, add, lambda state: F.concat(F.flatten(state["blocks"]),
                                                                  state["block"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether 12 to 19 digits have a sum that ends in 0, every second from the right doubled."""
    digits = F.split(F.reverse(_digits(value)), "")

    def worth(digit: Column, place: Column) -> Column:
        n = digit.cast("int")
        return F.when(place % 2 == 0, n).otherwise(n * 2 - F.when(n > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(digits, worth), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.length(_digits(value)).between(12, 19) & (total % 10 == 0)


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
    "card": _passes_luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}
#: Cheap tests that a text must pass before its matches are located.
_POSSIBLE = {
    "email": lambda t: t.contains("@"),
    "ip": lambda t: t.rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"),
    "card": lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"),
    "phone": lambda t: t.contains("+"),
}


def _of_kind(text: Column, kind: str) -> Column:
    found = F.transform(
        _matches(text, PATTERNS[kind], _VALID[kind]),
        lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("order"), m["end"],
                           F.lit(kind).alias("kind"), m["value"]))
    return F.when(_POSSIBLE[kind](text), found).otherwise(F.array())


def identifiers(text: Column) -> Column:
    """Direct identifiers of a text: start, order of kind, end (exclusive), kind and value."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_of_kind(text, kind) for kind in KINDS]))


def _context_mark(k: int) -> Column:
    """The least hash of the longer words around a term; edited copies mostly keep it."""
    others = F.filter("words", lambda w: (F.length(w) > 3) & ~w.contains(F.col("term.value")))
    return F.coalesce(F.array_min(F.transform(others, lambda w: F.xxhash64(w, F.lit(k)))),
                      F.lit(0)).alias(f"context_{k}")


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Places where a document holds a term that gives away one of its identifiers.

    ``docs`` has a unique ``doc_id`` and ``text``. A term is judged where it stands next to an
    identifier, and found everywhere in the documents in which it does. The share of the identifier's
    information that the term holds is 1 - log(n(t) / n(t, i)) / log(N / n(i)), with N documents in
    all, n(t), n(i) and n(t, i) of them holding the term, the identifier and both together. Both must
    meet in different contexts, of which exact and near copies of one passage are one. Seen in one
    context, a term holds all the information if it is a name inside a sentence and no other document
    has the word, in any case. Returns ``doc_id`` and ``terms``, spans of kind ``term`` (to be
    generalised) or ``name`` (to be removed).
    """
    text = F.coalesce("text", F.lit(""))
    held = docs.select("doc_id", text.alias("text"), identifiers(F.col("text")).alias("ids")).where(
        F.col("doc_id").isNotNull() & (F.size("ids") > 0))
    near = held.select("doc_id", "text", F.explode("ids").alias("id")).select(
        "doc_id", F.lower(F.when(F.col("id.kind") == "email", F.col("id.value"))
                          .otherwise(_digits(F.col("id.value")))).alias("identifier"),
        F.explode(F.array(
            F.struct(F.substring("text", F.greatest(F.col("id.start") - CONTEXT, F.lit(0)) + 1,
                                 F.least(F.col("id.start"), F.lit(CONTEXT))).alias("text"),
                     F.when(F.col("id.start") > CONTEXT, F.substring(
                         "text", F.col("id.start") - CONTEXT, F.lit(1))).otherwise("").alias("before"),
                     F.lit("").alias("after")),
            F.struct(F.substring("text", F.col("id.end") + 1, F.lit(CONTEXT)).alias("text"),
                     F.lit("").alias("before"),
                     F.substring("text", F.col("id.end") + CONTEXT + 1, F.lit(1)).alias("after"))))
        .alias("side"))
    # A word that the context cuts off is not a term.
    whole = F.filter(_matches(F.col("side.text"), TERM), lambda t: ~(
        ((t["start"] == 0) & F.col("side.before").rlike(r"[\p{L}\p{N}]"))
        | ((t["end"] == F.length("side.text")) & F.col("side.after").rlike(r"[\p{L}\p{N}]"))))
    near = stored(near.select(
        "doc_id", "identifier", "side", F.split("side.text", r"\s+").alias("words"),
        F.explode(whole).alias("term")).select(
        "doc_id", "identifier", *[_context_mark(k) for k in range(CONTEXT_MARKS)],
        F.lower("term.value").alias("term"),
        (F.col("term.value").rlike(r"^\p{L}+$") & F.substring(
            "side.text", F.lit(1), F.col("term.start").cast("int")).rlike(INSIDE)).alias("name")),
        "personal_data")

    marks = [F.count_distinct(f"context_{k}") for k in range(CONTEXT_MARKS)]
    together = stored(near.groupBy("term", "identifier").agg(
        F.least(*marks).alias("contexts"), F.count_distinct("doc_id").alias("both")), "personal_data")
    of_identifier = near.groupBy("identifier").agg(F.count_distinct("doc_id").alias("n_identifier"))
    total = docs.count()

    def holding(words: Column) -> DataFrame:
        return (docs.select(F.explode(F.array_distinct(words)).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))

    terms = holding(F.transform(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), F.lower))
    share = 1 - (F.log(F.greatest("n_term", "both") / F.col("both"))
                 / F.log(F.lit(total) / F.col("n_identifier")))
    disclosing = stored(together.where("contexts > 1").join(terms, "term")
                        .join(of_identifier, "identifier").where(F.col("n_identifier") < total)
                        .select("term", "identifier", share.alias("share"))
                        .where(F.col("share") >= DISCLOSING), "personal_data")
    # Grouped first, so that words frequent next to identifiers are one row each.
    once = (near.groupBy("term").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"),
                                     F.min("name").alias("name"))
            .where("doc_id = last and name")
            .join(holding(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
                  .where("n_term = 1"), "term"))
    found = (near.select("doc_id", "term", "identifier").join(disclosing, ["term", "identifier"])
             .select("doc_id", "term", "share")
             .unionByName(once.select("doc_id", "term", F.lit(1.0).alias("share")))
             .groupBy("doc_id", "term").agg(
                 F.when(F.max("share") >= IDENTIFYING, "name").otherwise("term").alias("kind")))
    found = stored(found, "personal_data")
    places = (docs.select("doc_id", "text").join(found.select("doc_id").distinct(), "doc_id", "left_semi")
              .select("doc_id", F.explode(_matches(F.col("text"), TERM)).alias("place"))
              .select("doc_id", F.lower("place.value").alias("term"), "place.start", "place.end"))
    return (places.join(found, ["doc_id", "term"]).groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("terms")))


def _with_spans(docs: DataFrame, base: str, terms: str) -> DataFrame:
    """Add the identifiers of each text and the disclosing terms that lie outside them."""
    found = stored(disclosing_terms(docs), "personal_data").select(
        F.col("doc_id").alias("_doc"), F.col("terms").alias(terms))
    docs = docs.withColumn(base, identifiers(F.col("text")))
    outside = F.filter(terms, lambda t: ~F.exists(
        base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return (docs.join(found, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
            .withColumn(terms, F.coalesce(outside, F.array().cast(SPANS))))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    ``docs`` has a unique ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``base`` (identifiers by start, then kind) and ``terms`` (disclosing terms by start), both arrays
    of ``start``, ``end`` (exclusive, in characters) and ``kind``. A null text has no spans. A row
    without ``doc_id`` gets its identifiers, but takes no part in the search for terms.
    """
    found = _with_spans(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                        "base", "terms")
    return found.select("doc_id", F.transform("base", lambda s: F.struct(
        s["start"], s["end"], s["kind"])).alias("base"), "terms")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data taken out of ``text``; null texts stay null.

    An identifier becomes the name of its kind in angle brackets, overlapping ones become one. A
    disclosing term becomes ``<term>`` or disappears. An ``n_chars`` column is counted anew; all
    other columns stay.
    """
    columns = docs.columns
    found = _with_spans(docs, "_base", "_terms")
    spans = F.array_sort(F.concat(
        F.transform("_base", lambda s: F.struct(s["start"], s["end"], s["kind"])), F.col("_terms")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        label = F.when(span["kind"] == "name", F.lit("")).otherwise(
            F.concat(F.lit("<"), span["kind"], F.lit(">")))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] < state["at"], state["out"])
            .otherwise(F.concat(state["out"], F.array(gap, label))).alias("out"))

    text = F.aggregate(spans, start, replace, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring("text", s["at"] + 1, F.length("text"))))
    clean = found.withColumn("text", F.when(F.size(spans) > 0, text).otherwise(F.col("text")))
    if "n_chars" in columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(columns)


def document_personal_data_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Counts, checksum and list of the personal data in every document."""
    found = personal_data(spark.read.parquet(f"{tables_root}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    order = F.array(*[F.lit(k) for k in [*KINDS, "name", "term"]])
    both = F.transform(F.array_sort(F.transform(
        F.concat("base", "terms"), lambda s: F.struct(
            s["start"], F.array_position(order, s["kind"]).alias("order"), s["end"], s["kind"]))),
        lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return found.select(
        "doc_id", *[F.size(F.array_remove(F.transform("base", lambda s: s["kind"] == F.lit(k)), False))
                    .cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(both).alias("spans"))
