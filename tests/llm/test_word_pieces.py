"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random
from array import array

import pytest

from cliniflow.llm.word_pieces import (MODEL, PieceDecoder, PieceEncoder, with_piece_ids,
                                       with_piece_texts)

sentencepiece = pytest.importorskip("sentencepiece")
PARTS = ["a", "the", " ", "  ", "▁", "é", "é", "日本語", "\n", "\t", "1", "2024", "🙂", "x" * 70, "ing", "<s>", "<0x0A>",
         "\x00", "​", "�", "ﷺ", "ß", "Strauß"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def test_ids_equal_the_library(model):
    encoder, draw = PieceEncoder(model), random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.choice([0, 1, 2, 6, 30]))) for _ in range(5_000)]
    for start in range(0, 5_000, 100):
        part = texts[start:start + 100]
        assert [list(array("i", ids)) for ids in encoder.encode(part)] == encoder.library.encode(part)


def test_any_ids_decode_as_in_the_library(model):
    decoder, draw = PieceDecoder(model), random.Random(6)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for _ in range(20_000):
        ids = draw.choices(draw.choice([range(300), range(32_000), [0, 1, 2, 259, 28705, 6312, 230, 143]]),
                           k=draw.choice([0, 1, 2, 5]))
        assert decoder.decode(ids) == library.decode(ids), ids


def test_a_wrong_id_stops_the_batch(model):
    encoder = PieceEncoder(model)
    encoder.encode(["some words"])
    encoder[" some"] = array("i", [7]).tobytes()
    with pytest.raises(ValueError, match="differently"):
        encoder.check([" some"])


def test_round_trip_of_a_table(spark, model):
    texts = [None, "", " ", "Hello  world ", "word " * 300_000, "x" * 100_000, "twice", "twice"]
    rows = [(i // 2 if i else None, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    encoded = with_piece_ids(docs, model)
    assert encoded.columns == ["doc_id", "text", "decoded", "piece_ids"]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    out = with_piece_texts(encoded, model, text="again").collect()
    assert [r["text"] for r in out] == texts and {r["decoded"] for r in out} == {"kept"}
    for row in out:
        assert row["piece_ids"] == library.encode(row["text"] or "") and row["again"] == (row["text"] or "")
    assert with_piece_texts(with_piece_ids(docs.limit(0), model), model).count() == 0
    assert with_piece_texts(spark.sql("select cast(null as array<int>) piece_ids"), model).first()["decoded"] is None
