"""Packing: exact round trip to the tokenizer's ids, and no padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cliniflow.llm.packing import VOCABULARY, Packer, TokenBytes, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True
ENCODER = TokenBytes(PATH)


@settings(max_examples=1000, deadline=None)
@given(st.text(st.sampled_from("ab1'st.,é \n\t \x1c  ö<|>漢"), max_size=40))
def test_cached_words_give_the_tokenizers_ids(text):
    plain = TOKENIZER.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == plain


def test_sample_documents_give_the_tokenizers_ids(spark, sf001):
    for row in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect():
        plain = TOKENIZER.encode(row["text"], add_special_tokens=False).ids
        assert np.frombuffer(ENCODER.encode(row["text"]), "<u4").tolist() == plain


def test_round_trip(spark):
    texts = [None, "", "It's  a   test.\n \nTwo", "<|endoftext|>", "word " * 9000, "x" * 5000]
    texts += [f"Text number {i} " * (i % 90) for i in range(400)]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(3)
    pieces = pack_documents(docs, PATH).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p["doc_id"]].append(p)
        of_sequence[p["sequence_id"]].append(p)
    for i, text in enumerate(texts):
        own = sorted(of_doc[i], key=lambda p: p["start"])
        ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p["tokens"] for p in own), "<u4").tolist() == ids
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    for own in of_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048 and at & (at - 1) == 0


def test_choice_keeps_the_sum_of_squares_least():
    """Each placement is compared with trying every level."""
    r = np.random.default_rng(5)
    packer = Packer(32)
    for i in range(500):
        n = int(r.integers(1, 33))
        before = packer.level.copy()
        packer.add(i, b"\0\0\0\0" * n)
        if n == 32:
            continue
        best = min(
            int((changed ** 2).sum()) for h in range(33 - n) if h == 0 or before[h]
            for changed in [before - (np.arange(33) == h) * (h > 0)
                            + (np.arange(33) == h + n) * (h + n < 32)])
        assert int((packer.level ** 2).sum()) == best


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_a_word_is_tokenised_once_for_all_texts(monkeypatch):
    encoder, seen = TokenBytes(PATH), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda text: seen.append(text) or encode(text))
    texts = [f"No. {i}\n word  {i} \n" + " ".join(f"word{k}" for k in range(300)) for i in range(50)]
    texts += [None, "", "a\n  b", " \nb", "  "]
    ids = encoder.encode_all(pa.array(texts))
    assert [list(np.frombuffer(t, "<u4")) for t in ids] == [encode(t or "") for t in texts]
    assert " ".join(seen).split().count("word7") == 1
