"""Token ids against the tiktoken library, exact round trips and hand-counted lengths."""

import os
import random
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken

from toolcrib.llm import byte_bpe, token_counts

# Made-up texts with marks, wide spaces, split characters and repeated signs.
TEXTS = [None, "", " ", "Hello  world,it's 2025!\n\n x", "é\u3000ñ \u00a0ß 中文字符😀😀", "a" * 3000, "-" * 70 + " =" * 40,
         "<|endoftext|> is text", "\t\ttabs and\r\nlines  "]


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.default_tokenizer()


@pytest.fixture(scope="module")
def reference():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_offsets_and_round_trip(spark, tokenizer, reference):
    rng = random.Random(5)
    signs = ["a", "the ", " ", "\n", "é", "中", "'s", "1", ".", "\u00a0", "😀", "\u0301", "--"]
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    for row in byte_bpe.decode(byte_bpe.encode(docs, tokenizer), tokenizer).collect():
        text = texts[row.doc_id] or ""
        want = reference.encode_ordinary(text)
        assert row.token_ids == want
        assert row.decoded == text
        assert row.token_starts == (reference.decode_with_offsets(want)[1] if want else [])


def test_a_large_batch_takes_little_memory(tokenizer):
    codec = byte_bpe.ByteBpe(tokenizer.to_str())
    batch = pa.record_batch({"text": ["Tools lent and returned. " * 100] * 10_000})
    tracemalloc.start()
    for part in byte_bpe._slices(batch, 0):
        codec.character_starts(part.column(0), *codec.encode(part.column(0)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20


def test_forgotten_words_are_encoded_again(tokenizer, reference, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_CUTS", 5)
    codec = byte_bpe.ByteBpe(tokenizer.to_str())
    for text in ("one two three", "two three four five", "one six two seven", "one two three"):
        assert codec.encode(pa.array([text]))[0].tolist() == reference.encode_ordinary(text)
        assert len(codec.known) <= 8


def test_length_curve(spark):
    lengths = spark.createDataFrame([(0,), (3,), (3,), (5000,), (9000,)], "n_tokens long")
    histogram = token_counts.length_histogram(lengths)
    rows = {r.n_tokens: r for r in token_counts.limit_curve(histogram).collect()}
    assert [rows[n].docs_longer for n in (0, 3, 5000, 9000)] == [4, 2, 1, 0]
    assert [rows[n].tokens_kept for n in (0, 3, 5000, 9000)] == [0, 12, 10006, 14006]
    assert rows[3].docs_share == 0.6 and rows[3].tokens_total == 14006
    kept = {r.context_limit: (r.docs_longer, r.tokens_kept) for r in token_counts.kept_at(histogram, [2, 6000]).collect()}
    assert kept == {2: (4, 8), 6000: (1, 11006)}
    assert token_counts.limit_curve(token_counts.length_histogram(lengths.limit(0))).count() == 0


def test_length_curve_equals_counting(spark):
    rng = random.Random(4)
    lengths = [rng.choice([rng.randint(0, 40), rng.randint(0, 30_000)]) for _ in range(700)]
    curve = token_counts.limit_curve(token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")))
    rows = curve.collect()
    assert {r.n_tokens for r in rows} == set(lengths) and len(rows) == len(set(lengths))
    for r in rows:
        longer = [n for n in lengths if n > r.n_tokens]
        assert (r.n_docs, r.docs_total, r.tokens_total) == (lengths.count(r.n_tokens), len(lengths), sum(lengths))
        assert (r.docs_longer, r.tokens_longer) == (len(longer), sum(longer))
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths)
        assert r.docs_share == pytest.approx(1 - len(longer) / len(lengths))
