"""Short codes for vectors: a codebook for each part of a vector, fitted on all of them.

Vectors are cut into equal parts, and each part gets the number of the nearest entry of its part's
codebook. Codebooks are fitted by Lloyd's method: all parts are assigned, then each entry moves to
the mean of its parts. Components are whole numbers throughout, so results don't depend on how
Spark divides or orders the rows.

Each partition's vectors are packed once into blocks with a cover tree for each part, and the
blocks are written to the shared checkpoint folder. A tree's node covers parts within a radius of
its centre, and these stand side by side. If the centre is nearer to one entry than to any other by
more than twice the radius, so are all its parts: they go to that entry together, with their sum
read from cumulative sums. Only other nodes are opened, down to leaves whose parts are compared one
by one. Each task hands on one sum for each entry, so what a round moves depends on the codebooks
alone.

Defined results: a vector goes if it is null, holds null or non-finite components or some too large
for exact squares in 64 bits (beyond 90,000 for 64 components), or differs in length from the
vector of the smallest id. A null id counts as the largest. If the length is no multiple of the
number of parts, an error says so. Fewer vectors than entries give fewer entries. Equal distances
go to the lower entry, and entries without parts stay. Repeated rows count each. Further columns
are left out. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.session import run_dir, ship_package

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Whole steps in one unit of a component.
SCALE = 1024
#: Vectors of a block, and parts that a tree's leaf holds at least.
BLOCK_ROWS, LEAF = 4096, 32
#: A node is not divided if its rows would fall into more than this share of pieces.
PIECES = 0.25


def squared_gaps(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows from all entries, both whole numbers."""
    largest = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0))
    if rows.shape[1] * (2.0 * largest) ** 2 < 2**53:
        rows, entries = rows.astype(float), entries.astype(float)
        return (rows**2).sum(axis=1)[:, None] - 2 * (rows @ entries.T) + (entries**2).sum(axis=1)
    return sum((rows[:, i, None] - entries[None, :, i]) ** 2 for i in range(rows.shape[1]))


def cover_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree over the rows of ``points``, its nodes level by level.

    ``order`` puts the rows of each node side by side, from ``first`` to ``end``. A node's
    children, numbered ``child`` to ``child_end``, have at most half its radius: the first centre
    takes all rows that near, the next one those of the others, and so on.
    """
    order = np.arange(len(points))
    nodes, radii, children = [(0, len(points), 0)], [], []
    for at, (first, end, centre) in enumerate(nodes):
        rows = order[first:end].copy()
        gaps = ((points[rows] - points[centre]) ** 2).sum(axis=1)
        radii.append(gaps.max() ** 0.5)
        children.append(len(nodes))
        pieces, left, middle = [], rows, centre
        while len(left) and len(rows) > LEAF and radii[at] and len(pieces) <= PIECES * len(rows):
            near = ((points[left] - points[middle]) ** 2).sum(axis=1) <= gaps.max() / 4
            pieces.append((middle, left[near]))
            left = left[~near]
            middle = left[0] if len(left) else None
        if pieces and not len(left):
            order[first:end] = np.concatenate([piece for _, piece in pieces])
            for middle, piece in pieces:
                nodes.append((first, first + len(piece), middle))
                first += len(piece)
    first, end, centre = np.array(nodes).T
    return {"order": order, "first": first, "end": end, "centre": points[centre].astype(np.int64),
            "radius": np.array(radii), "child": np.array(children), "child_end": np.array([*children[1:], len(nodes)])}


def assign(points: np.ndarray, tree: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of each row, in the tree's order, and the sum and number of each entry's rows."""
    nearest = np.empty(len(points), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    before = np.vstack([np.zeros_like(points[:1]), np.cumsum(points, axis=0)])
    nodes = np.array([0])
    while len(nodes):
        gaps = np.sqrt(squared_gaps(tree["centre"][nodes], entries))
        best = gaps.argmin(axis=1)
        lead = np.partition(gaps, 1, axis=1)[:, 1] - gaps.min(axis=1) if len(entries) > 1 else np.full(len(nodes), np.inf)
        # The margin covers the rounding of square roots.
        clear = lead * (1 - 1e-9) > 2 * tree["radius"][nodes] + 1e-6
        first, end = tree["first"][nodes], tree["end"][nodes]
        np.add.at(sums, best[clear], before[end[clear]] - before[first[clear]])
        np.add.at(counts, best[clear], end[clear] - first[clear])
        for a, b, entry in zip(first[clear], end[clear], best[clear]):
            nearest[a:b] = entry
        child, child_end = tree["child"][nodes], tree["child_end"][nodes]
        leaves = np.flatnonzero(~clear & (child == child_end))
        if len(leaves):
            rows = np.concatenate([np.arange(first[i], end[i]) for i in leaves])
            nearest[rows] = squared_gaps(points[rows], entries).argmin(axis=1)
            np.add.at(sums, nearest[rows], points[rows])
            counts += np.bincount(nearest[rows], minlength=len(entries))
        nodes = np.concatenate([np.arange(child[i], child_end[i]) for i in np.flatnonzero(~clear)] or [nodes[:0]])
    return nearest, sums, counts


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors with their trees."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            whole = np.floor(rows.column(2).flatten().to_numpy().astype(float) * SCALE).astype(np.int64)
            file = io.BytesIO()
            arrays = {}
            for part, points in enumerate(np.split(whole.reshape(rows.num_rows, -1), PARTS, axis=1)):
                tree = cover_tree(points)
                arrays |= {f"{part}_{name}": values for name, values in tree.items()}
                arrays[f"{part}_points"] = points[tree["order"]].astype(np.int32)
            np.savez(file, **arrays)
            lists = [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(i)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([file.getvalue()])], names=["ids", "labels", "trees"])


def _parts(trees: pa.Scalar) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Points and tree of each part of a block."""
    with np.load(io.BytesIO(trees.as_py())) as arrays:
        for part in range(PARTS):
            yield (arrays[f"{part}_points"].astype(np.int64),
                   {name[2:]: arrays[name] for name in arrays.files if name.startswith(f"{part}_")})


def moved_entries(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean of its parts, rounded down."""
    _, entries, size = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, entries, size + 1), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, (points, tree) in enumerate(_parts(trees)):
                    _, sums, counts = assign(points, tree, codebooks[part])
                    total[part] += np.column_stack([sums, counts])
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], names=["place", "total"])

    rows = (blocks.select("trees").mapInArrow(totals, "place long, total long")
            .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
    total = np.zeros((PARTS, entries, size + 1), np.int64)
    total.ravel()[rows["place"].to_numpy()] = rows["total"].to_numpy()
    sums, counts = total[..., :-1], total[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _coded(blocks: DataFrame, codebooks: np.ndarray, fields: str) -> DataFrame:
    """Id, label, code and error of each vector."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, trees in zip(*batch.columns):
                codes = np.empty((len(ids), PARTS), np.uint8)
                errors = np.zeros(len(ids), np.int64)
                for part, (points, tree) in enumerate(_parts(trees)):
                    nearest, _, _ = assign(points, tree, codebooks[part])
                    codes[tree["order"], part] = nearest
                    errors[tree["order"]] += ((points - codebooks[part][nearest]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([row.tobytes().hex() for row in codes], pa.string()),
                     pa.array(errors)], names=["vec_id", "label", "code", "error"])

    return blocks.select("ids", "labels", "trees").mapInArrow(code, fields)


def vector_codes(vectors: DataFrame) -> DataFrame:
    """Codes for a table of ``vec_id``, ``embedding`` and ``label``.

    Per vector: ``code``, two hexadecimal digits for each part; ``error``, its squared distance
    from what the code stands for; ``label_error``, the errors of its label together; and
    ``codebooks_sha256``, the digest of all entries, the same in every row.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "vector-codes")
    vectors = vectors.select("vec_id", "label", "embedding")
    fields = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, "
              f"label {vectors.schema['label'].dataType.simpleString()}, code string, error long")

    def below(limit: float) -> DataFrame:
        return vectors.where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < limit)))

    def smallest(of: DataFrame, number: int) -> list[list[float]]:
        return [r[0] for r in of.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(number)
                .select("embedding").collect()]

    first = smallest(below(float("inf")), ENTRIES)
    size = len(first[0]) if first else 0
    if not size:
        return spark.createDataFrame([], f"{fields}, label_error long, codebooks_sha256 string")
    if size % PARTS:
        raise ValueError(f"vectors of {size} components can't be cut into {PARTS} equal parts")
    limit = (2**62 / size) ** 0.5 / 2 / SCALE
    kept = below(limit).where(F.size("embedding") == size)
    if any(len(v) != size or max(map(abs, v)) >= limit for v in first):
        first = smallest(kept, ENTRIES)
    entries = np.floor(np.array(first, float) * SCALE).astype(np.int64)
    codebooks = np.stack(np.split(entries, PARTS, axis=1))

    types = [f"array<{vectors.schema[c].dataType.simpleString()}>" for c in ("vec_id", "label")]
    layout = f"ids {types[0]}, labels {types[1]}, trees binary"
    kept.mapInArrow(_packed, layout).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(layout).parquet(f"{folder}/blocks")
    for _ in range(ROUNDS):
        codebooks = moved_entries(blocks, codebooks)
    _coded(blocks, codebooks, fields).write.parquet(f"{folder}/codes")
    codes = spark.read.schema(fields).parquet(f"{folder}/codes")
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return vector_codes(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
