"""Byte-level BPE encoding and decoding of whole texts, over Arrow batches.

The ranks of a ``.tiktoken`` file become a tokenizer of the ``tokenizers`` library: every
way to build a token from two others is a merge, ordered by the token's rank, which gives
the same ids as merging by rank. A white space that follows another character always starts
a new match of the split pattern, so a text can be cut there without changing its tokens; so can a word before a mark.
Words repeat, so each distinct cut is encoded once for a batch and its ids are copied to
all its places with numpy. Work and memory follow the size of a batch.

Defined results: a null text counts as an empty one; an empty text has no tokens and
decodes to no bytes. Rows are independent, so repeated rows and long texts need no care,
and an empty table gives an empty result. Input columns keep their names; if one has the
name of an added column, the added column takes its place.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from toolcrib.session import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Distinct cuts whose ids a Python worker keeps between batches.
KEPT_CUTS = 400_000
#: Bytes of text that are encoded at once. The work arrays take many times as much, in each Python worker.
SLICE_BYTES = 4 << 20
_WORD = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_SPACE = np.array([b == 0x20 or 0x09 <= b <= 0x0D or 0x1C <= b <= 0x1F for b in range(256)])
_MARK = np.array([0x20 < b < 0x7F for b in range(256)]) & ~_WORD


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Bytes that Latin-1 prints stand for themselves; the others follow from U+0100 on.
    """
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in prints else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A ``tokenizers`` tokenizer that gives the ids of merging by rank."""
    characters = byte_characters()
    spelled = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = sorted((rank, ranks[token[:cut]], ranks[token[cut:]], spelled[token[:cut]], spelled[token[cut:]])
                    for token, rank in ranks.items() for cut in range(1, len(token))
                    if token[:cut] in ranks and token[cut:] in ranks)
    tokenizer = Tokenizer(models.BPE(vocab={spelled[token]: rank for token, rank in ranks.items()},
                                     merges=[(left, right) for *_, left, right in merges],
                                     ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"),
         pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def _cut_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Starts of the cuts in the UTF-8 bytes of a batch.

    These are texts, spaces after a character that isn't white space, and ASCII marks after
    an ASCII letter or digit. A byte that may end a wide white space counts as one.
    """
    cut = np.zeros(len(data), bool)
    cut[1:] = _WORD[data[:-1]] & _MARK[data[1:]]
    spaces = np.flatnonzero(data[1:] == 0x20)
    last, ahead = data[spaces], data[np.maximum(spaces - 1, 0)]
    wide_space = (last >= 0x80) & np.isin(ahead, (0xC2, 0x9A, 0x80, 0x81))
    cut[spaces[~(_SPACE[last] | wide_space)] + 1] = True
    cut[text_starts] = True
    return np.flatnonzero(cut)


def _spread(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """values[start : start + count] of all starts, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - counts), counts) + np.arange(total)]


class ByteBpe:
    """Encodes and decodes Arrow columns; built once in each Python worker."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = sorted(self.tokenizer.get_vocab().items(), key=lambda item: item[1])
        table: list[bytes] = [b""] * (vocabulary[-1][1] + 1)
        for spelled, token_id in vocabulary:
            table[token_id] = bytes(byte_of[c] for c in spelled)
        self.token_bytes = pa.array(table, pa.large_binary())
        self.token_sizes = np.array([len(t) for t in table], np.int64)
        self.numerals = pa.array([str(i) for i in range(len(table))], pa.large_string())
        self.known: dict[bytes, bytes] = {}

    def _ids_of(self, cuts: list[bytes]) -> list[bytes]:
        new = [c for c in cuts if c not in self.known]
        if len(self.known) + len(new) > KEPT_CUTS:
            self.known = {c: self.known[c] for c in cuts if c in self.known}
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            encoded = self.tokenizer.encode_batch_fast([c.decode("utf-8", "replace") for c in part],
                                                       add_special_tokens=False)
            self.known.update((c, array("i", e.ids).tobytes()) for c, e in zip(part, encoded, strict=True))
        return [self.known[c] for c in cuts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, one after another, and where each text's ids start (and the last end)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or offsets[0] == offsets[-1]:
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        starts = _cut_starts(data, offsets[:-1][offsets[:-1] < len(data)])
        bounds = np.append(starts, len(data))
        cuts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        cuts = cuts.dictionary_encode()
        ids = self._ids_of(cuts.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        places = cuts.indices.to_numpy()
        counts = sizes[places]
        tokens = _spread(np.frombuffer(b"".join(ids), np.int32), (np.cumsum(sizes) - sizes)[places], counts)
        before = np.concatenate(([0], np.cumsum(counts)))
        return tokens, before[np.searchsorted(starts, offsets)]

    def character_starts(self, texts: pa.Array, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where each token starts in its text, in characters.

        Bytes are mapped to the characters that hold them, so a token that starts inside a
        character gets the start of that character.
        """
        data = np.frombuffer(b"".join(t.encode() for t in texts.to_pylist() if t), np.uint8)
        sizes = self.token_sizes[tokens]
        character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - 1
        starts = character[np.cumsum(sizes) - sizes]
        counts = np.diff(bounds)
        firsts = starts[np.minimum(bounds[:-1], max(len(starts) - 1, 0))] if len(starts) else np.zeros(len(counts), int)
        return starts - np.repeat(firsts, counts)

    def decode(self, tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The bytes of each text. Tokens may end inside a character, so only whole texts are put together."""
        return _joined(self.token_bytes, tokens, bounds, b"")

    def decimal(self, tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Each text's ids as decimal numbers with commas between them."""
        return _joined(self.numerals, tokens, bounds, ",")


def _joined(table: pa.Array, tokens: np.ndarray, bounds: np.ndarray, between: str | bytes) -> pa.Array:
    parts = table.take(pa.array(tokens))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds), parts), pa.scalar(between, table.type))


@functools.lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBpe(tokenizer_json)


def _slices(batch: pa.RecordBatch, column: int, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most_bytes`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_starts`` (the first character of each token in the text)."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer.to_str())
    docs = docs.drop("token_ids", "token_starts")
    at = docs.columns.index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for whole in batches:
            for batch in _slices(whole, at):
                tokens, bounds = bpe.encode(batch.column(at))
                starts = bpe.character_starts(batch.column(at), tokens, bounds)
                lists = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(v.astype(np.int32)))
                         for v in (tokens, starts)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *lists],
                                                 names=[*batch.schema.names, "token_ids", "token_starts"])

    added = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("token_ids", "token_starts")]
    return docs.mapInArrow(work, T.StructType([*docs.schema.fields, *added]))


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``token_ids``; bytes that aren't UTF-8 become U+FFFD."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer.to_str())
    encoded = encoded.drop("decoded")
    at = encoded.columns.index("token_ids")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in batches:
            lists = batch.column(at)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            texts = bpe.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())],
                names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(work, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def digest_round_trip(docs: DataFrame, tokenizer: Tokenizer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: its number of tokens and the SHA-256 of its ids and of the bytes that they decode to.

    Encodes and decodes in one pass, so token lists never leave the Python worker. Two
    corpora encoded apart can be compared by these digests alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer.to_str())

    def digests(values: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(v).hexdigest() for v in values.cast(pa.large_binary()).to_pylist()], pa.string())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for whole in batches:
            for batch in _slices(whole, 1):
                tokens, bounds = bpe.encode(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(bounds)), digests(bpe.decimal(tokens, bounds)),
                     digests(bpe.decode(tokens, bounds))],
                    names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    fields = [docs.schema[key], T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    return docs.select(key, text).mapInArrow(work, T.StructType(fields))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """``n_tokens`` of every text, and nothing else."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer.to_str())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for whole in batches:
            for batch in _slices(whole, 0):
                yield pa.RecordBatch.from_arrays([pa.array(np.diff(bpe.encode(batch.column(0))[1]))], names=["n_tokens"])

    return docs.select(F.col(text)).mapInArrow(work, "n_tokens long")


def default_tokenizer(folder: str | None = None) -> Tokenizer:
    """The multilingual vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return build_tokenizer(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)))


def encode_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the bytes they decode to."""
    return digest_round_trip(spark.read.parquet(f"{base_dir}/documents.parquet"), default_tokenizer())
