"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

Conversations that begin with the same turns can share the work of a model on those turns. Each
distinct sequence of first turns is a node. A turn is known by a digest of its role and text, so
texts are read once and never moved. Turns stand in columns by their position, and one SQL ROLLUP
over a block of such columns groups all prefixes of all conversations together; ``grouping_id``
tells their depth. A longer conversation has one more row for each further block, grouped under
the node where the block before it ends, so one query covers every length.

Every node belongs to the smallest conversation in it. A conversation leaves nodes to smaller ones
up to some depth and owns all deeper ones. What a node's subtree holds is therefore a sum over the
conversations in the node, each adding what it owns; no step walks the trie level by level.

Defined results: a null role or text counts as an empty one. Turns are ordered by ``turn``, null
first, and equal ones by their digests, so repeated rows are turns of their own. Rows without a
``conv_id`` belong to no conversation and are left out. An empty table has no nodes, not even a
root. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.session import run_dir

#: Positions of one ROLLUP.
BLOCK = 8
#: Conversations whose ids are put together before they are digested: those equal in all higher bits.
LIST_BITS = 16


def turn_ids(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``turn_id``: 16 bytes of digest and 4 with the text's length."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.unhex(F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))).alias("turn_id"))


def _chars(turn_id: Column) -> Column:
    return F.coalesce(F.conv(F.hex(F.substring(turn_id, 17, 4)), 16, 10).cast("long"), F.lit(0))


def _marks(place: Column, turn_id: Column) -> list[Column]:
    """Two hashes of a turn at its place; a node's key is the exclusive or of its turns' marks."""
    return [F.when(turn_id.isNull(), 0).otherwise(F.xxhash64(*c)) for c in ((place, turn_id), (turn_id, place))]


def _paths(turns: DataFrame) -> DataFrame:
    """One row for each block of each conversation.

    ``a`` and ``b`` are the key of the node before the block and ``chars`` the characters up to
    it. ``steps`` holds the block's turns with the key of the node that each of them leads to.
    """
    conversation = Window.partitionBy("conv_id")
    so_far = conversation.orderBy(F.col("turn").asc_nulls_first(), "turn_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("place", F.count("turn_id").over(so_far).cast("int") - 1)
    a, b = _marks(F.col("place"), F.col("turn_id"))
    keyed = placed.select(
        "conv_id", "place", "turn_id", F.bit_xor(a).over(so_far).alias("a"), F.bit_xor(b).over(so_far).alias("b"),
        F.sum(_chars(F.col("turn_id"))).over(so_far).alias("chars"),
        F.sum(_chars(F.col("turn_id"))).over(conversation).alias("all_chars"),
        F.count("turn_id").over(conversation).alias("n_turns"))
    step = F.when(F.col("turn_id").isNotNull(), F.struct("place", "turn_id", "a", "b", "chars"))
    blocks = keyed.groupBy("conv_id", F.floor(F.greatest("place", F.lit(0)) / BLOCK).cast("int").alias("block")).agg(
        F.array_sort(F.collect_list(step)).alias("steps"), F.max("all_chars").alias("all_chars"),
        F.max("n_turns").alias("n_turns"))
    first = F.get("steps", F.lit(0))
    before = [F.coalesce(first[key].bitwiseXOR(mark), F.lit(0)).alias(key)
              for key, mark in zip("ab", _marks(first["place"], first["turn_id"]))]
    chars = F.coalesce(first["chars"] - _chars(first["turn_id"]), F.lit(0)).alias("chars")
    return blocks.select("conv_id", "block", *before, chars, "steps", "all_chars", "n_turns")


def _nodes(paths: DataFrame) -> DataFrame:
    """All nodes, from one ROLLUP: keys, depth, smallest conversation and sums over the members."""
    places = [f"t{i}" for i in range(BLOCK)]
    wide = paths.select("*", *[F.get("steps", F.lit(i))["turn_id"].alias(t) for i, t in enumerate(places)])
    groups = paths.sparkSession.sql(f"""
        SELECT block, a, b, {', '.join(places)}, {BLOCK} - bit_count(grouping_id()) AS n_places,
               min(conv_id) AS conv_id, count(*) AS n_convs, sum(all_chars) AS all_chars,
               max(n_turns) AS longest, max(chars) AS chars_before
        FROM {{wide}} GROUP BY block, a, b, ROLLUP ({', '.join(places)})""", wide=wide)
    turns = [F.col(t) for t in places]
    last = F.get(F.array(*turns), F.col("n_places") - 1)
    marks = [_marks(F.col("block") * BLOCK + i, t) for i, t in enumerate(turns)]
    depth = F.col("block") * BLOCK + F.col("n_places")
    keys = [reduce(Column.bitwiseXOR, column, F.col(key)) for key, column in zip("ab", zip(*marks))]
    # Without a turn, a group is the root or a node that the block before has too.
    found = groups.where(last.isNotNull() | ((F.col("n_places") == 0) & (F.col("block") == 0)))
    return found.select(
        keys[0].alias("a"), keys[1].alias("b"), last.alias("turn_id"), depth.alias("depth"), "conv_id", "n_convs",
        "all_chars", "longest", _chars(last).alias("chars"),
        (F.col("chars_before") + sum(map(_chars, turns)) - _chars(last)).alias("chars_before"))


def _owned(nodes: DataFrame) -> DataFrame:
    """``nodes`` with what their conversation owns: characters, first and last depth, and a leaf or none."""
    owner = Window.partitionBy("conv_id")
    parent = [F.col(key).bitwiseXOR(mark).alias(f"parent_{key}")
              for key, mark in zip("ab", _marks(F.col("depth") - 1, F.col("turn_id")))]
    return nodes.select(
        "*", *parent, F.sum("chars").over(owner).alias("own_chars"), F.min("depth").over(owner).alias("own_from"),
        F.max("depth").over(owner).alias("own_to"), F.min("chars_before").over(owner).alias("own_after"),
        F.max((F.col("longest") == F.col("depth")).cast("long")).over(owner).alias("own_leaf")).drop("turn_id")


def _joined_by_others(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Per node, what the conversations in it own, all but the smallest; ``n_branches`` of them leave there."""
    owners = nodes.where("depth = own_from AND depth > 0").select("conv_id", "own_from", "own_chars", "own_leaf")
    root = F.struct(F.lit(-1).alias("place"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    steps = F.transform("steps", lambda s: F.struct(s["place"].alias("place"), s["a"].alias("a"), s["b"].alias("b")))
    steps = F.when(F.col("block") == 0, F.concat(F.array(root), steps)).otherwise(steps)
    passed = paths.select("conv_id", F.explode(steps).alias("step")).join(owners, "conv_id").where(
        F.col("step.place") + 1 < F.col("own_from"))
    return passed.groupBy(F.col("step.a").alias("a"), F.col("step.b").alias("b")).agg(
        F.sum("own_chars").alias("others_chars"), F.sum("own_leaf").alias("others_leaves"),
        F.count_if(F.col("step.place") + 2 == F.col("own_from")).alias("n_branches"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's lists, which come one after another."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if key == (a, b):
                digest.update(b",")
            elif key:
                done.append((*key, digest.hexdigest()))
                digest = hashlib.sha256()
            key = (a, b)
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), row)) for row in done], _DIGEST)
    if key:
        yield pa.RecordBatch.from_pylist([{"a": key[0], "b": key[1], "ends_sha256": digest.hexdigest()}], _DIGEST)


_DIGEST = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def _ends(paths: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there.

    A digest takes its input in order, so the ids of one node pass through one task. They come as
    ready lists and are never held together.
    """
    last = F.get("steps", F.size("steps") - 1)
    at_end = paths.where(F.col("n_turns") <= (F.col("block") + 1) * BLOCK).select(
        "conv_id", *[F.coalesce(last[key], F.lit(0)).alias(key) for key in "ab"])
    lists = at_end.groupBy("a", "b", F.shiftright("conv_id", LIST_BITS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (lists.repartition("a", "b").sortWithinPartitions("a", "b", "part")
            .mapInArrow(_digests, "a long, b long, ends_sha256 string"))


def trie_of(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns``, rows of ``conv_id``, ``turn`` and ``turn_id``.

    ``conversations`` names those that may have no turn by their ``conv_id``; they are members
    of the root. Per node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``, that of
    its parent; ``n_convs``, its members; ``n_children``; ``n_leaves``, nodes without children in
    its subtree; ``saved_tokens``, the characters in its subtree that needn't be read again; and
    ``ends_sha256``, the digest of the sorted ids of the conversations that end there.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "prefix-trie")
    if conversations is not None:
        turns = turns.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id").distinct(), True)
    written = {}
    for name, make in (("paths", lambda: _paths(turns)), ("nodes", lambda: _owned(_nodes(written["paths"])))):
        table = make()
        table.write.parquet(f"{folder}/{name}")
        written[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
    nodes, paths = written["nodes"], written["paths"]
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    whole = (nodes.join(_joined_by_others(nodes, paths), ["a", "b"], "left").join(_ends(paths), ["a", "b"], "left")
             .join(parents, ["parent_a", "parent_b"], "left"))
    others = {c: F.coalesce(c, F.lit(0)) for c in ("others_chars", "others_leaves", "n_branches")}
    smallest_chars = F.col("own_after") + F.col("own_chars")
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        (others["n_branches"] + (F.col("own_to") > F.col("depth")).cast("long")).alias("n_children"),
        (others["others_leaves"] + F.col("own_leaf")).alias("n_leaves"),
        (F.col("all_chars") - smallest_chars - (F.col("n_convs") - 1) * F.col("chars_before")
         - others["others_chars"]).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The nodes of the trie over a table of ``conv_id``, ``turn``, ``role`` and ``text``."""
    return trie_of(turn_ids(turns))
