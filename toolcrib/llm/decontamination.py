"""Removal of documents that contain text of a benchmark, by Wu-Manber search for word windows.

Each benchmark item gives its windows of 13 consecutive words (a shorter item is one window).
A document is searched for all of them at once: the pair of words that ends at a position
says how far the search can move on without missing a window, which is nearly a whole window
for most pairs. Where it says nothing, the windows that end in this pair are compared word by
word. Windows are searched in one pass for each length that occurs.

The benchmark is read in blocks of a limited number of words; for each block the documents
are searched once, without a shuffle. Only blocks go to the driver and the executors, where each
Python worker builds a block's tables once; they take about 270 bytes for each of its words. Of all
blocks but the last, only the hits are written: texts are read again, but never copied.

Defined results: words are runs of letters, digits and characters beyond ASCII, with A-Z in
lower case. Null texts have no words and hit nothing. An item with a null id still marks words
but is not listed; repeated items are listed once. Empty tables give no rows or no hits.
Columns of the input with the name of an added one are replaced.
"""

from __future__ import annotations

import uuid
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toolcrib.session import run_dir, ship_package

WINDOW = 13
#: Words of the benchmark that are searched for at once.
BLOCK_WORDS = 1_000_000
#: A-Z in lower case; all other ASCII characters but digits and a-z become spaces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_PLAIN).split() if text else []


class WordSearch:
    """Wu-Manber tables for windows of one length.

    Words are numbers here. ``ending`` holds, by the last words of a window, where in ``words`` it
    ends, or all windows with these last words if there are several.
    """

    def __init__(self, length: int, items: list[tuple[int | None, list[bytes]]]):
        self.length, self.block = length, min(2, length)
        self.farthest = length - self.block + 1
        self.numbers: dict[bytes, int] = {}
        self.words, self.owners, self.ids = array("i"), array("i"), [item_id for item_id, _ in items]
        self.shifts: dict[int, int] = {}
        self.ending: dict[int, int | dict[bytes, set[int]]] = {}
        for owner, (_, words) in enumerate(items):
            first = len(self.words)
            self.words.extend(self.numbers.setdefault(word, len(self.numbers)) for word in words)
            self.owners.extend([owner] * len(words))
            for end in range(first + self.block, len(self.words) + 1):
                if end - first < length:
                    key = self._key(self.words[end - self.block:end])
                    self.shifts[key] = min(self.shifts.get(key, self.farthest), length - (end - first))
                else:
                    self._add(end)

    @staticmethod
    def _key(numbers: array) -> int:
        return numbers[0] << 32 | numbers[-1]

    def _add(self, end: int) -> None:
        key = self._key(self.words[end - self.block:end])
        known = self.ending.get(key)
        if known is None:
            self.ending[key] = end
            return
        if isinstance(known, int):
            known = self.ending[key] = {self.words[known - self.length:known].tobytes(): {self.owners[known - 1]}}
        known.setdefault(self.words[end - self.length:end].tobytes(), set()).add(self.owners[end - 1])

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Start of every occurrence, and the places of the items that have it."""
        number, ending, length, block = self.numbers.get, self.ending, self.length, self.block
        end, last = length, len(words)
        while end <= last:
            low, high = number(words[end - block]), number(words[end - 1])
            key = -1 if low is None or high is None else low << 32 | high
            windows = ending.get(key)
            if windows is None:
                end += self.shifts.get(key, self.farthest)
                continue
            here = array("i", [number(word, -1) for word in words[end - length:end]])
            if not isinstance(windows, int):
                if found := windows.get(here.tobytes()):
                    yield end - length, found
            elif self.words[windows - length:windows] == here:
                yield end - length, {self.owners[windows - 1]}
            end += 1


def build_searches(items: list[tuple[int | None, bytes | None]], window: int = WINDOW) -> list[WordSearch]:
    """The tables for a block of items, one for each length of window that it has."""
    by_length: dict[int, list[tuple[int | None, list[bytes]]]] = defaultdict(list)
    for item_id, text in items:
        if words := words_of(text):
            by_length[min(window, len(words))].append((item_id, words))
    return [WordSearch(length, those) for length, those in sorted(by_length.items())]


#: The tables that this Python worker used last, under the name of their block.
_BUILT: dict[str, list[WordSearch]] = {}


def _search(docs: DataFrame, items: list[tuple[int | None, bytes | None]], text: str) -> DataFrame:
    """``docs`` with ``n_words``, and the edges of hit runs and ids of found items added to ``_hits`` and ``_items``."""
    at, *before = (docs.columns.index(c) for c in (text, "_hits", "_items"))
    shared, name = docs.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex
    fields = [f for f in docs.schema.fields if f.name not in ("_hits", "_items")]
    kept = [docs.columns.index(f.name) for f in fields]
    added = (T.StructType().add("n_words", T.LongType()).add("_hits", T.ArrayType(T.LongType()))
             .add("_items", T.ArrayType(T.LongType())))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _BUILT:
            _BUILT.clear()
            _BUILT[name] = build_searches(shared.value)
        for batch in batches:
            counts, hits, found = [], [], []
            for value, spans, ids in zip(batch.column(at).cast(pa.binary()), *(batch.column(i).to_pylist() for i in before), strict=True):
                words = words_of(value.as_py())
                runs, items_here = list(zip((spans or [])[::2], (spans or [])[1::2])), set(ids or [])
                for search in _BUILT[name]:
                    for start, owners in search.find(words):
                        runs.append((start, start + search.length))
                        items_here.update(search.ids[owner] for owner in owners)
                counts.append(len(words))
                hits.append([edge for run in _merged(runs) for edge in run])
                found.append([i for i in items_here if i is not None])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())),
                 pa.array(found, pa.list_(pa.int64()))], names=[f.name for f in fields] + added.names)

    return docs.mapInArrow(work, T.StructType([*fields, *added.fields]))


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs in order, with those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                        block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_runs`` (start and end word of each hit run), ``n_hit`` words,
    the ``items`` found (ids in the order of their decimal text) and ``contaminated``.

    A document is contaminated if a twentieth of its words or more are hit.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (2 * block_words) + 1  # a word and the space after it take two bytes at least
    docs = docs.drop("n_words", "_hits", "_items", "hit_runs", "n_hit", "items", "contaminated")
    columns = docs.columns
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))

    def words_of_block(number: int) -> list[tuple[int | None, bytes | None]]:
        rows = items.where(block == number).distinct().collect()
        return [(i, bytes(t) if t is not None else None) for i, t in rows]

    nothing = [F.lit(None).cast("array<long>").alias(c) for c in ("_hits", "_items")]
    found = docs.select("*", *nothing)
    if blocks > 1:
        # A text is known by two hashes, so its hits can join it later.
        hashes = [F.xxhash64(text).alias("_a"), F.xxhash64(F.lit(1), text).alias("_b")]
        path = run_dir(spark, "benchmark-hits")
        for number in range(blocks - 1):
            hits = _search(docs.select(*hashes, F.col(text), *nothing), words_of_block(number), text).where(F.size("_hits") > 0)
            hits.select("_a", "_b", "_hits", "_items").dropDuplicates(["_a", "_b"]).write.mode("append").parquet(path)
        earlier = spark.read.schema("_a long, _b long, _hits array<long>, _items array<long>").parquet(path)
        earlier = earlier.groupBy("_a", "_b").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("_hits", "_items")])
        earlier.write.parquet(f"{path}-together")  # so that Spark plans the join by its size
        earlier = spark.read.schema(earlier.schema).parquet(f"{path}-together")
        found = docs.select("*", *hashes).join(earlier, ["_a", "_b"], "left").drop("_a", "_b")
    found = _search(found, words_of_block(blocks - 1), text)
    runs = F.transform(F.expr("sequence(0, size(_hits) - 1, 2)"), lambda i: F.struct(
        F.get("_hits", i.cast("int")).alias("start"), F.get("_hits", i.cast("int") + 1).alias("end")))
    runs = F.when(F.size("_hits") > 0, runs).otherwise(F.array().cast("array<struct<start:bigint,end:bigint>>"))
    n_hit = F.aggregate("hit_runs", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return (found.withColumn("hit_runs", runs)
            .select(*[F.col(f"`{c}`") for c in columns], "n_words", "hit_runs", n_hit.alias("n_hit"),
                    F.array_sort(F.transform("_items", lambda i: i.cast("string"))).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and from which items."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
