"""Groups of near-duplicate texts by the Jaccard similarity of their word n-grams.

The n-grams of a text are hashed into groups, and the text becomes a point: how many n-grams
fall into each group. Two texts can't share more n-grams than the sum of the smaller count in
every group. An R-tree over the points keeps the largest count of every group in each node,
so the same sum bounds a text's overlap with all texts below a node. Pairs that survive are
compared n-gram by n-gram.

One tree over a corpus would hardly prune, as unrelated texts of one length have similar
counts. So texts are first divided into neighbourhoods that no link leaves: texts that have a run
of n-grams in common, which follow each other in the order of their hashes and are among the first
ones of either text, are neighbours. Two texts of the wanted similarity fail to be so with a chance
below ``MISS``, however long they are, since the order is random. Texts that share no more than a
passage hardly ever are: the chance falls with each n-gram of the run. A neighbourhood that is too
large for a task is cut into blocks, and each pair of blocks is a task of its own. Texts that
are connected already are not compared again, and a task returns a tree of links, never all pairs.

Texts with equal sets are one point from the start, so copies cost nothing.

Defined results: null and blank texts have no n-grams and are linked with nothing. A text of
fewer words than n has its whole sequence as one n-gram. A row with a null id takes part and
gets the group of its text. Repeated rows are in one group. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.llm.components import connected_components
from toolcrib.session import run_dir, ship_package

#: Groups of n-grams, i.e. coordinates of a point.
GROUPS = 64
#: Children of a node of the tree.
FANOUT = 32
#: N-grams in a block of a neighbourhood.
BLOCK_NGRAMS = 1_000_000
#: Highest chance to miss a pair that has just the wanted similarity.
MISS = 1e-11


class WordHashes(dict):
    """64-bit hashes of words, kept for those seen last."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_set(text: bytes | None, n: int, hashes: WordHashes) -> np.ndarray:
    """The distinct n-grams of a text as sorted 64-bit hashes. A-Z count as lower case."""
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(n, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        mixed = (mixed ^ codes[place:place + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def run_length(percent: int) -> int:
    """N-grams of a run. Texts that differ in more than a fifth may well have no longer one than two."""
    return 3 if percent >= 80 else 2


@functools.cache
def places_looked_at(percent: int) -> int:
    """How many first n-grams of a text are searched for runs.

    In the common order of two texts each n-gram is shared with the chance of the similarity.
    ``open_runs`` holds the chances that no run is complete yet, by the length of the present one.
    """
    shared = percent / 100
    open_runs, places = [1.0] + [0.0] * (run_length(percent) - 1), 0
    while sum(open_runs) >= MISS:
        open_runs = [sum(open_runs) * (1 - shared), *[chance * shared for chance in open_runs[:-1]]]
        places += 1
    return places


def run_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the runs of a text. One of few n-grams also has its pairs, as a difference can part those of another."""
    first = grams[:places_looked_at(percent)]
    keys = []
    for length in {run_length(percent), 2} if len(grams) <= 5 else {run_length(percent)}:
        runs = np.full(max(len(first) - length + 1, 0), length, np.uint64)
        for place in range(length):
            runs = (runs ^ first[place:place + len(runs)]) * np.uint64(0xD6E8FEB86659FD93)
        keys.append(runs)
    return np.concatenate(keys).view(np.int64)


def sketch(docs: DataFrame, n: int, percent: int, key: str, text: str) -> DataFrame:
    """``doc``, ``place`` (a hash of the text), ``n_ngrams``, ``point`` (an id of the set) and ``keys``."""
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, points, keys = [], [], []
            for value in batch.column(2):
                grams = ngram_set(value.as_py(), n, hashes)
                sizes.append(len(grams))
                points.append(int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "big", signed=True)
                              if len(grams) else None)
                keys.append(run_keys(grams, percent))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                              pa.array(points, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                                             names=["doc", "place", "n_ngrams", "point", "keys"])

    return docs.select(F.col(key).cast("long"), F.xxhash64(text), F.col(text).cast("binary")).mapInArrow(
        work, "doc long, place long, n_ngrams long, point long, keys array<long>")


class CountTree:
    """An R-tree over count vectors: ``levels[0]`` holds the points, each level above the maxima of its nodes."""

    def __init__(self, points: np.ndarray):
        self.levels = [points]
        while len(self.levels[-1]) > FANOUT:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT), axis=0))

    def reach(self, point: np.ndarray, needed: float) -> np.ndarray:
        """The points whose overlap with ``point`` may be ``needed`` or more."""
        nodes = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            nodes = nodes[np.minimum(level[nodes], point).sum(axis=1) >= needed]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1])]
        return nodes


def links_within(sets: list[np.ndarray], sides: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is similar, as places in ``sets``; only sets of different sides if there are two."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    points = np.array([np.bincount((sets[i] % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for i in order],
                      np.int32)
    side = np.array([sides[i] for i in order])
    across = len(set(sides)) > 1
    tree, root = CountTree(points), np.arange(len(order))
    # N-grams as small numbers, all sets one after another: one look-up then compares a set with many.
    numbers = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    present = np.zeros(numbers.max() + 1, np.int64)
    for i in range(1, len(order)):
        # similarity p needs an overlap of p / (1 + p) of both sizes; the other size is p of this one at least
        least = percent * sizes[i] / 100
        found = tree.reach(points[i], percent * (sizes[i] + least) / (100 + percent) - 1e-6)
        found = found[(found < i) & (sizes[found] >= least - 1e-6)]
        if across:
            found = found[side[found] != side[i]]
        found = found[root[found] != root[i]]
        bound = np.minimum(points[found], points[i]).sum(axis=1)
        found = found[bound * (100 + percent) >= percent * (sizes[found] + sizes[i])]
        if not len(found):
            continue
        own = numbers[ends[i] - sizes[i]:ends[i]]
        present[own] = 1
        begins = np.cumsum(sizes[found]) - sizes[found]
        places = np.repeat(ends[found] - sizes[found] - begins, sizes[found]) + np.arange(sizes[found].sum())
        shared = np.add.reduceat(present[numbers[places]], begins)
        present[own] = 0
        linked = found[100 * shared >= percent * (sizes[found] + sizes[i] - shared)]
        for j in linked[np.unique(root[linked], return_index=True)[1]]:
            root[root == root[j]] = root[i]
            yield order[i], order[j]


def _links(tiles: DataFrame, n: int, percent: int) -> DataFrame:
    """Links found in each tile; its rows follow each other."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, tile, rows = WordHashes(), None, []

        def found() -> pa.RecordBatch:
            links = list(links_within([r[1] for r in rows], [r[2] for r in rows], percent)) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([rows[link[side]][0] for link in links], pa.int64())
                                               for side in (0, 1)], names=["a", "b"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:3] != tile:
                    if len(rows) > 1:
                        yield found()
                    tile, rows = row[:3], []
                rows.append((row[4], ngram_set(row[5], n, hashes), row[3]))
        if len(rows) > 1:
            yield found()

    return (tiles.select("area", "low", "high", "side", "point", F.col("text").cast("binary"))
            .repartition("area", "low", "high").sortWithinPartitions("area", "low", "high")
            .mapInArrow(work, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    sketches = stored(sketch(docs, n, percent, key, text), "sketches")
    # One row for each distinct set, with one of the rows that have it.
    points = stored(sketches.where("point IS NOT NULL").groupBy("point").agg(
        F.min("doc").alias("doc"), F.min_by(F.struct("doc", "place"), F.struct("doc", "place")).alias("sample"),
        F.first("n_ngrams").alias("n_ngrams"), F.first("keys").alias("keys")), "points")
    keyed = points.select("point", F.explode("keys").alias("key"))
    shared = (keyed.groupBy("key").agg(F.min("point").alias("least"), F.max("point").alias("most"))
              .where("least != most").select("key", "least"))
    areas = connected_components(keyed.join(shared, "key").where("point != least").select("point", "least"))
    areas = points.join(areas.withColumnRenamed("node", "point").withColumnRenamed("component", "area"), "point").select(
        "point", "area", "n_ngrams", F.col("sample.doc").alias("doc"), F.col("sample.place").alias("place"))
    areas = stored(areas, "areas")
    # Large neighbourhoods are cut into blocks; a tile holds a block, or two of them.
    blocks = areas.groupBy("area").agg((F.floor(F.sum("n_ngrams") / BLOCK_NGRAMS) + 1).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    samples = areas.join(blocks, "area").select("point", "area", "blocks", block.alias("block"),
                                                F.coalesce("doc", F.lit(0)).alias("doc"), "place")
    # Repeated rows are combined before the shuffle; from there each text moves once more, to its tiles.
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("doc"), F.xxhash64(text).alias("place"),
                        F.col(text).alias("text")).dropDuplicates(["doc", "place"])
    placed = samples.join(texts, ["doc", "place"]).withColumn("partner", F.explode(F.expr("sequence(0, blocks - 1)")))
    tiles = placed.select("area", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
                          F.when(F.col("block") == F.col("partner"), 0).otherwise(F.col("block")).alias("side"),
                          "point", "text")
    linked = connected_components(_links(tiles, n, percent))
    groups = (points.join(linked.withColumnRenamed("node", "point"), "point", "left")
              .select("point", "doc", F.coalesce("component", "point").alias("group")))
    least = groups.groupBy("group").agg(F.min("doc").alias("component_id"))
    named = groups.join(least, "group").select("point", "component_id")
    return sketches.join(named, "point", "left").select(
        F.col("doc").alias(key), F.col("n_ngrams").alias("n_shingles"),
        F.coalesce("component_id", "doc").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest id stays.

    Rows with a null id stay. Of rows that repeat the smallest id, all stay.
    """
    groups = near_duplicate_groups(docs, n, percent, key, text)
    leaders = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_copy")).distinct()
    return docs.join(leaders, F.col(key) == F.col("_copy"), "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word n-grams."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, n=3, percent=90)
