"""Vector codes against Lloyd's method on all pairs of vectors and entries."""

import hashlib

import numpy as np
import pytest

from toolcrib.llm import vector_codes


def plain_codes(rows, parts=4, entries=256):
    """Codes of ``(vec_id, vector, label)`` rows, by comparing every part with every entry."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])),
                  key=lambda r: (r[0], r[1]))
    whole = np.floor(np.array([r[1] for r in kept]) * 1024).astype(np.int64).astype(object)
    codes, errors, books = [], 0, []
    for points in np.split(whole, parts, axis=1):
        book = points[:entries].copy()
        for turn in range(5):
            gaps = np.array([((points - entry) ** 2).sum(axis=1) for entry in book])
            nearest = gaps.astype(object).argmin(axis=0)
            for entry in set(nearest) if turn < 4 else ():
                book[entry] = points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        errors = errors + gaps.min(axis=0)
        books += book.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    by_label = {}
    for row, error in zip(kept, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + error
    return [(row[0], bytes(map(int, code)).hex(), error, by_label[row[2]], digest)
            for row, code, error in zip(kept, zip(*codes), errors)]


def rows_of(codes):
    return sorted(tuple(r) for r in codes.select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect())


@pytest.mark.parametrize("scale", [0.3, 50_000.0])
def test_equals_all_pairs(spark, scale):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, scale, (40, 16))
    vectors = [(centres[i % 40] + rng.normal(0, scale / 300, 16) * (i % 3)).astype(np.float32).tolist() for i in range(3000)]
    rows = [(i * 7, v, None if i % 5 == 0 else i % 4) for i, v in enumerate(vectors)]
    rows += [(1, None, 2), (2, [None] * 16, 2), (3, [float("nan")] * 16, 2), (4, [float("inf")] * 16, 1)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    assert rows_of(vector_codes.vector_codes(table.repartition(3))) == sorted(plain_codes(rows))


def test_trees_give_whole_subtrees_to_one_entry():
    rng = np.random.default_rng(4)
    points = np.repeat(rng.integers(-9000, 9000, (12, 4)), 500, axis=0) + rng.integers(-20, 20, (6000, 4))
    tree = vector_codes.cover_tree(points)
    assert len(tree["first"]) > 12
    ordered = points[tree["order"]]
    for first, end, centre, radius in zip(*(tree[k] for k in ("first", "end", "centre", "radius"))):
        assert ((ordered[first:end] - centre) ** 2).sum(axis=1).max() <= radius**2 + 1e-6
    nearest, sums, counts = vector_codes.assign(ordered, tree, points[::500])
    assert (nearest == vector_codes.squared_gaps(ordered, points[::500]).argmin(axis=1)).all()
    assert (counts == np.bincount(nearest, minlength=12)).all() and (sums.sum(axis=0) == points.sum(axis=0)).all()


def test_few_and_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string"
    rows = [(5, [0.5, 1.0, -0.25, 2.0], "a"), (5, [0.5, 1.0, -0.25, 2.0], "a"), (8, [0.1] * 4, None)]
    odd = [(9, [1e300] * 4, "a"), (10, [1.0] * 8, "a"), (11, [], "a")]
    assert rows_of(vector_codes.vector_codes(spark.createDataFrame(rows + odd, schema))) == sorted(plain_codes(rows))
    assert vector_codes.vector_codes(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.vector_codes(spark.createDataFrame([(1, [1.0] * 6, "a")], schema))
