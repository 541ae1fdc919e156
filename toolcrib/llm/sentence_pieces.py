"""SentencePiece encoding and decoding of whole texts, by a table of distinct marked words.

A SentencePiece model marks each white space and then joins characters into pieces. Where no
piece goes on over a mark, the marked words of a text are segmented independently. Each batch
therefore gets a table of its distinct marked words; each of them is segmented once, and the ids
are joined back to all places where the word stands. A worker keeps short words for its next
batches. A model whose pieces do cross marks, or whose rules look at more than one word, gets
whole texts instead, so the ids always equal the library's.

Defined results: a null text counts as an empty one, which has no ids but those of begin and end.
Rows are independent, so repeated rows and long texts need no care, and an empty table gives an
empty result. Input columns keep their names; if one has the name of an added column, the added
column takes its place.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from toolcrib.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: Words that a Python worker keeps between batches, and the longest of them in bytes.
KEPT_WORDS, KEPT_BYTES = 500_000, 64
#: Text that is segmented at once, in bytes.
SLICE_BYTES = 16 << 20


def read_model(folder: str | None = None) -> bytes:
    """The model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as model:
        return model.read()


def words_are_independent(model: bytes) -> bool:
    """Whether a text's ids are those of its marked words, one after another.

    That holds if texts are taken as they are, but for a mark before the first word, and if no
    piece has a mark after another character.
    """
    parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = parsed.normalizer_spec
    plain = (rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
             and not rules.precompiled_charsmap and not parsed.trainer_spec.treat_whitespace_as_suffix)
    return plain and not any(MARK in piece.piece.lstrip(MARK) for piece in parsed.pieces)


class PieceCodec:
    """Encodes Arrow columns and decodes lists of ids; built once in each Python worker."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.by_word = words_are_independent(model)
        self.known: dict[bytes, bytes] = {}

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts without their first space, and the number of words of each text.

        A word starts at a space after another character. It goes on over further spaces, and
        over one that ends the text, where no word would be left.
        """
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        starts = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
        if not self.by_word or not len(data):
            return (pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(
                np.append(starts, len(data))), pa.py_buffer(data)]), (np.diff(offsets) > 0).astype(np.int64))
        cut = np.zeros(len(data) + 1, bool)
        # 0x81 ends the mark itself, which texts may hold too.
        cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81)
        cut[offsets[1:][offsets[1:] > 0] - 1] = False
        cut[starts] = False
        spaces = np.flatnonzero(cut)
        cut[starts] = True
        firsts = np.flatnonzero(cut[:-1])
        left_out = np.searchsorted(spaces, firsts)
        bounds = np.append(firsts - left_out, len(data) - len(spaces))
        words = pa.Array.from_buffers(pa.large_binary(), len(firsts),
                                      [None, pa.py_buffer(bounds), pa.py_buffer(np.delete(data, spaces))])
        return words, np.diff(np.searchsorted(firsts, offsets))

    def _segmented(self, words: list[bytes]) -> pa.LargeListArray:
        """The ids of each word, from those known already or from the library."""
        new = [w for w in words if w not in self.known]
        ids = {w: array("i", i).tobytes()
               for w, i in zip(new, self.library.encode([w.decode() for w in new], num_threads=1), strict=True)}
        found = [self.known.get(w) or ids[w] for w in words]
        if len(self.known) + len(ids) > KEPT_WORDS:
            self.known = {}
        self.known.update((w, i) for w, i in itertools.islice(ids.items(), KEPT_WORDS) if len(w) <= KEPT_BYTES)
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, with those of begin and end around them."""
        words, counts = self._marked_words(pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary()))
        table = words.dictionary_encode()
        ids = self._segmented(table.dictionary.to_pylist()).take(table.indices)
        sizes = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy())))
        edges = sizes[np.concatenate(([0], np.cumsum(counts)))]
        begin, end = self.library.bos_id(), self.library.eos_id()
        bounds = edges + np.arange(len(edges)) * ((begin >= 0) + (end >= 0))
        tokens = np.empty(bounds[-1], np.int32)
        inner = np.ones(len(tokens), bool)
        for token, places in ((begin, bounds[:-1]), (end, bounds[1:] - 1)):
            if token >= 0:
                tokens[places], inner[places] = token, False
        tokens[inner] = ids.flatten().to_numpy()
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts of the ids; a null list counts as an empty one."""
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
        tokens = ids.flatten().to_numpy(zero_copy_only=False).tolist()
        return [self.library.decode(tokens[a:b]) for a, b in zip([0, *ends], ends)]


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about SLICE_BYTES of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def encode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each text with those of begin and end."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("piece_ids")
    at = docs.columns.index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _slices(whole, at):
                yield pa.RecordBatch.from_arrays([*batch.columns, codec(shared.value).encode(batch.column(at))],
                                                 names=[*batch.schema.names, "piece_ids"])

    return docs.mapInArrow(work, T.StructType([*docs.schema.fields,
                                               T.StructField("piece_ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``piece_ids``."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    encoded = encoded.drop("decoded")
    at = encoded.columns.index("piece_ids")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(codec(shared.value).decode(batch.column(at)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(work, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def digest_round_trip(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: its number of ids, and the SHA-256 of the ids and of the text that they decode to.

    Ids are digested as little-endian 32-bit numbers. Both directions take one pass, so lists of
    ids never leave the Python worker.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _slices(whole, 1):
                ids = codec(shared.value).encode(batch.column(1))
                bounds, tokens = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.array([hashlib.sha256(tokens[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string()),
                     pa.array([hashlib.sha256(t.encode()).hexdigest() for t in codec(shared.value).decode(ids)],
                              pa.string())],
                    names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    fields = [docs.schema[key], T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    return docs.select(key, text).mapInArrow(work, T.StructType(fields))


def encode_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the piece ids of every document and of the text they decode to."""
    return digest_round_trip(spark.read.parquet(f"{base_dir}/documents.parquet"), read_model())
