"""Piece ids against the sentencepiece library on whole texts, and exact round trips."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from toolcrib.llm import sentence_pieces

# Made-up texts with marks, wide spaces, repeated rows, and spaces at both ends.
TEXTS = [None, "", " ", "  ", "a ", " a", "  a  b ", "\u2581", "a \u2581 b \u2581", "x\u2581 y", "Hello  world,it's 2025!\n\n x",
         "\u4e2d\u6587\u5b57\u7b26 \U0001f600\u0301", "</s> <s> <unk>", "\x00 \t tab", "a" * 5000, "word " * 3000, "word", "word"]


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.read_model()


def test_ids_and_round_trip(spark, model):
    rng = random.Random(11)
    signs = ["a", "the", " ", " ", "\n", "\u00e9", "\u4e2d", "1", ".", "\u00a0", "\u2581", "\U0001f600", "\u0e01"]
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(1000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece_ids string")
    library = SentencePieceProcessor(model_proto=model)
    rows = sentence_pieces.decode(sentence_pieces.encode(docs, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.piece_ids == want, texts[row.doc_id]
        assert row.decoded == library.decode(want)


def test_words_leave_the_table_when_it_is_full(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KEPT_WORDS", 3)
    codec, library = sentence_pieces.PieceCodec(model), SentencePieceProcessor(model_proto=model)
    for text in ["one two three", "two four five six", "one six seven", "one one"]:
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text, add_bos=True, add_eos=True)]


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_pieces.digest_round_trip(docs, model).count() == 0
    assert sentence_pieces.encode(docs, model).columns == ["doc_id", "text", "piece_ids"]
