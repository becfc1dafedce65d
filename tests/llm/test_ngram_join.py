"""The similarity join against brute force on small texts."""

from __future__ import annotations

import random
import re

import pytest

from cliniflow.llm.ngram_join import similar_documents


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+",
                       "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1)))


def brute_force(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    sets = {i: shingles(t, n) for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and \
                    100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return sorted((i, len(sets[i]), find(i)) for i in sets)


def made_up_texts(seed: int) -> list[tuple]:
    """Random words; copies with a few words changed, so that many pairs lie near the threshold."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["The", "ÉTÉ", "été", "a b"]
    rows = []
    for _ in range(12):
        base = r.choices(words, k=r.choice([5, 30, 60, 120]))
        rows.append(" ".join(base))
        for _ in range(r.randrange(8)):
            copy = list(base)
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = r.choice(words)
            rows.append("\n".join(copy).upper() if r.random() < 0.3 else " ".join(copy))
    rows += [None, "", " \t\n", "one", "ONE", "one two", "one two", "one two three",
             " ".join(r.choices(words, k=30_000))]
    r.shuffle(rows)
    return [(i * 3 + 1, t, "x") for i, t in enumerate(rows)]


@pytest.mark.parametrize(("seed", "n", "percent"), [(1, 3, 90), (2, 5, 80)])
def test_equals_brute_force(spark, seed, n, percent):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(5)
    found = [tuple(r) for r in similar_documents(docs, n, percent).collect()]
    assert sorted(found) == brute_force(rows, n, percent)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
