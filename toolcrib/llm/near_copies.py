"""Near copies among texts, found by sketches of their three-word runs.

A sketch keeps, for each of many hash functions, one byte of the smallest hash of a text's runs.
Two texts agree on about as many bytes as they have runs in common, of all runs of both. Texts
that agree on a whole band of bytes are compared with the first text of that band, and those
that are alike are linked; linked texts form one group, so each needs only one link, and work
grows with the number of texts and not with the square of a group.

Defined results: texts of fewer than three words are alike if they are equal. An empty table has
no near copies.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.llm.components import connected_components

#: Bands of a sketch, and bytes in each.
BANDS, BAND_BYTES = 21, 6
#: Texts are near copies if they agree on this share of their sketches.
ALIKE = 0.8

_RANDOM = np.random.Generator(np.random.PCG64(7))
_FACTORS = _RANDOM.integers(0, 2**63, BANDS * BAND_BYTES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def sketch(text: str) -> bytes:
    """The sketch of a text; white space makes no difference."""
    words = text.split()
    if len(words) < 3:
        words = [" ".join(words)] * 3
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
    runs = (hashes[:-2] * _MIX + hashes[1:-1]) * _MIX + hashes[2:]
    runs ^= runs >> np.uint64(32)
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for start in range(0, len(runs), 4096):
        np.minimum(least, (runs[start:start + 4096, None] * _FACTORS).min(axis=0), out=least)
    return ((least * _MIX) >> np.uint64(56)).astype(np.uint8).tobytes()


def near_copies(texts: DataFrame, within: str, text_id: str = "text_id") -> DataFrame:
    """The ``text_id`` of every text that is a near copy of another one that stays.

    ``texts`` has a ``sketch`` for each ``text_id``, a unique long. Texts are compared only with
    those of equal ``within``.
    """
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: F.xxhash64(within, i, F.substring("sketch", i * BAND_BYTES + 1, F.lit(BAND_BYTES))))
    bands = texts.select(F.col(text_id).alias("b"), F.explode(band).alias("band"))
    firsts = bands.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last").drop("last")
    pairs = bands.join(firsts, "band").where("a < b").select("a", "b").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col(text_id).alias(end), F.hex("sketch").alias(f"sketch_{end}")), end)
    equal = F.aggregate(F.sequence(F.lit(0), F.lit(BANDS * BAND_BYTES - 1)), F.lit(0), lambda n, i: n + (
        F.substring("sketch_a", 2 * i + 1, F.lit(2)) == F.substring("sketch_b", 2 * i + 1, F.lit(2))).cast("int"))
    groups = connected_components(pairs.where(equal >= ALIKE * BANDS * BAND_BYTES).select("a", "b"))
    return groups.where("node != component").select(F.col("node").alias(text_id))
