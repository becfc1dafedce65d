"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cliniflow.llm import ranked_search as module


def terms_of(text):
    return ["".join(c.lower() if c.isascii() else c for c in w)
            for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force(docs, items, k):
    counts = [(d[0], Counter(terms_of(d[1]))) for d in docs if d[0] is not None]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    spread = Counter(t for _, c in counts for t in c)
    asked = {}
    for item in items:
        if item[0] is not None:
            asked.setdefault(item[0], set()).update(terms_of(item[1]))
    out = []
    for item, terms in asked.items():
        scored = []
        for doc_id, c in counts:
            norm = 50 + 50 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in terms if c[t])
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, short, block, k", [(8_000_000, 16, 500_000, 50), (3_000, 4, 8, 3), (900, 1, 1, 1)])
def test_equals_scoring_everything(spark, monkeypatch, shard, short, block, k):
    for name, value in (("SHARD_CHARS", shard), ("SHORT", short), ("BLOCK_TERMS", block)):
        monkeypatch.setattr(module, name, value)
    draw = random.Random(3)
    words = ["The", "the", "of", "née", "日本", "x1", "42"] + [f"w{i}" for i in range(60)]
    odds = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return " -".join(draw.choices(words, odds, k=n))

    docs = [(i, text(draw.choice([1, 8, 40])), "en") for i in range(600)]
    docs += [(700, None, "en"), (701, "", None), (702, "?! --", None), (None, text(9), None), (5, text(9), None),
             (703, "the " * 300_000 + "w59", None)] + docs[:40]
    items = [(i, text(6), 1) for i in range(12)] + [
        (20, None, 1), (21, "", 1), (22, "nowhere", 1), (None, "the", 1), (3, "w50 w51", 1), (23, "the the of", 1)]
    index = module.search_index(spark.createDataFrame(docs, "doc_id long, text string, item_id string"))
    got = module.search(module.stored(index, "test"), spark.createDataFrame(items, "item_id long, text string, score int"), k)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, k)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    none = module.stored(module.search_index(docs.limit(0)), "test")
    assert module.search(none, items).count() == 0
    assert module.search(module.stored(module.search_index(docs), "test"), items.limit(0)).count() == 0
