"""Source divergence against plain loops over whole texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cliniflow.llm import source_divergence as module

SCHEMA = "doc_id long, lang string, source string, text string, term string, value long"


def brute_force(rows, min_documents=10, top=10):
    groups, spread = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        found = ["".join(c.lower() if c.isascii() else c for c in w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang, source].update(found)
        spread[lang].update(set(found))
    out = set()
    for lang in spread:
        kept = sorted(t for t, n in spread[lang].items() if n >= min_documents)
        counts = {s: [c[t] for t in kept] for (l, s), c in groups.items() if l == lang}
        whole = [sum(c) for c in zip(*counts.values())]

        def shares(c):
            return [1 + 10**9 * (x + 2) // (sum(c) + 2 * len(kept)) for x in c]

        p = {s: shares(c) for s, c in counts.items()}
        q = shares(whole)
        for s in p:
            pairs = [(-sum((a - b) ** 2 // (a + b) for a, b in zip(p[s], p[o])), o.encode()) for o in p if o != s]
            terms = [(-((a - b) ** 2 // (a + b)), t.encode()) for a, b, t, c in zip(p[s], q, kept, counts[s])
                     if c and a > b]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                out |= {(lang, s, part, item.decode(), -value, rank)
                        for rank, (value, item) in enumerate(sorted(found)[:last], 1)}
    return out


@pytest.mark.parametrize("groups, terms", [(32, 8192), (2, 5)])
def test_equals_plain_loops_at_any_block_size(spark, monkeypatch, groups, terms):
    monkeypatch.setattr(module, "BLOCK_GROUPS", groups)
    monkeypatch.setattr(module, "BLOCK_TERMS", terms)
    monkeypatch.setattr(module, "HELD_COUNTS", 50)
    draw = random.Random(7)
    words = ["Haus", "haus", "über", "Über", "a1b", "x-y", "日本", "the", "of", "né", "no_w"] + list("klmnop")
    rows = [(i, draw.choice(["de", "en", None]), draw.choice(["s1", "S1", "", None, "ü", "z", "q", "s9"]),
             " ".join(draw.choices(words, k=draw.choice([0, 3, 30]))), "clash", 1) for i in range(400)]
    rows += [(1, "fr", "only", None, None, None), (None, "xx", "a", "rare", None, None),
             (1, "xx", "b", "", None, None), rows[0], rows[0]]
    rows.append((999, "en", "z", "the " * 700_000 + "klm", None, None))
    got = module.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == brute_force(rows)


def test_empty_table_gives_no_rows(spark):
    assert module.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_stay_exact_for_very_large_counts(spark):
    row = spark.sql("select 8999999999999 as count, 4000000000000000 as total, 1000000 as terms")
    assert row.select(module._share("count", "total", "terms")).first()[0] == (
        1 + 10**9 * 9000000000001 // (4 * 10**15 + 2 * 10**6))
