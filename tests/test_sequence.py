"""Skew-safe numbering and scans: a hot key is split across chunks and results stay exact."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from toolcrib.operators import sequence
from toolcrib.operators.sequence import (chunked, floored_final_count, floored_running_count, neighbour_rows,
                                         number_rows)


def _hot_rows(n=6000, seed=7):
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 40)
        ts = None if rng.random() < 0.01 else t0 + dt.timedelta(minutes=rng.randint(0, 5000))
        rows.append((i, key, ts, rng.choice([1, -1, -1, 0])))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id long, key long, ts timestamp, d int")


def _order():
    return [F.col("ts").asc_nulls_last(), F.col("id").asc()]


def _py_order(rows):
    return sorted(rows, key=lambda r: (r[1], r[2] is None, r[2] or dt.datetime.min, r[0]))


def test_hot_key_spans_several_chunks(spark):
    # AQE would merge this small input into one chunk; at scale chunks stay near the
    # advisory partition size, so switch coalescing off to see the split here.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        rows = _hot_rows()
        tagged = chunked(_frame(spark, rows), _order(), ["key"])
        assert tagged.where(F.col("key") == 1).select("_pid").distinct().count() > 2
        got = {r.id: r.k for r in number_rows(_frame(spark, rows), _order(), keys=["key"], name="k").collect()}
        hot = sorted(r for r in rows if r[1] == 1)
        assert sorted(got[r[0]] for r in hot) == list(range(1, len(hot) + 1))
    finally:
        spark.conf.set(key, "true")


def test_numbering_per_key_is_dense_and_ordered(spark):
    rows = _hot_rows()
    got = {r.id: r.k for r in number_rows(_frame(spark, rows), _order(), keys=["key"], name="k").collect()}
    want, last, k = {}, None, 0
    for r in _py_order(rows):
        k = k + 1 if r[1] == last else 1
        last = r[1]
        want[r[0]] = k
    assert got == want


def test_global_numbering_with_start(spark):
    rows = _hot_rows(800)
    got = sorted((r.n, r.id) for r in number_rows(_frame(spark, rows), ["id"], name="n", start=100).collect())
    assert got == [(101 + i, i) for i in range(800)]


def test_neighbours_match_plain_shift(spark):
    rows = _hot_rows()
    df = neighbour_rows(_frame(spark, rows), "key", _order(), ["id"], direction="next")
    got = {r.id: r.next_id for r in df.collect()}
    ordered = _py_order(rows)
    want = {a[0]: (b[0] if b[1] == a[1] else None) for a, b in zip(ordered, ordered[1:] + [(None, None)])}
    assert got == want


def test_floored_counter_matches_loop(spark):
    rows = _hot_rows()
    df = _frame(spark, rows)
    got = {r.id: r.out_after for r in floored_running_count(df, "key", _order(), "d").collect()}
    want, final, cur, last = {}, {}, 0, None
    for r in _py_order(rows):
        cur = 0 if r[1] != last else cur
        last = r[1]
        cur = max(cur + r[3], 0)
        want[r[0]] = cur
        final[r[1]] = cur
    assert got == want
    assert {r.key: r.final for r in floored_final_count(df, "key", _order(), "d").collect()} == final


def test_empty_inputs(spark):
    from toolcrib.operators import lending
    from toolcrib.schemas import LEDGER, REQUESTS, TOOLS
    empty = _frame(spark, [])
    assert number_rows(empty, _order(), keys=["key"], name="k").count() == 0
    assert floored_running_count(empty, "key", _order(), "d").count() == 0
    assert neighbour_rows(empty, "key", _order(), ["id"]).count() == 0
    tools = spark.createDataFrame([(1, "a", "Ladders", 1, 0, None, None)], TOOLS)
    ledger = spark.createDataFrame([], LEDGER)
    assert lending.apply_requests(tools, ledger, spark.createDataFrame([], REQUESTS)).count() == 0
    unknown_only = spark.createDataFrame([(1, 7, "ana", "check_in", False, dt.datetime(2026, 1, 1)),
                                          (2, None, "bo", "check_out", None, dt.datetime(2026, 1, 2))], REQUESTS)
    got = {r.id: r.outcome for r in lending.apply_requests(tools, ledger, unknown_only, guarded=False).collect()}
    assert got == {1: "ok", 2: "unknown_item"}


@pytest.mark.parametrize("direction", ["next", "prev"])
def test_neighbours_across_many_chunks(spark, direction):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        rows = _hot_rows(3000, seed=11)
        df = neighbour_rows(_frame(spark, rows), "key", _order(), ["id", "d"], direction=direction)
        got = {r.id: (r[f"{direction}_id"], r[f"_has_{direction}_"]) for r in df.collect()}
    finally:
        spark.conf.set(key, "true")
    ordered = _py_order(rows)
    if direction == "next":
        pairs = zip(ordered, ordered[1:] + [(None, None)])
    else:
        pairs = zip(ordered, [(None, None)] + ordered[:-1])
    want = {a[0]: ((b[0], True) if b[1] == a[1] else (None, False)) for a, b in pairs}
    assert got == want


def test_chunks_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "CHUNK_ROWS", 50)
    monkeypatch.setattr(sequence, "FEW_CHUNKS", 4)
    rows = spark.range(1000).selectExpr("id", "if(id % 3 = 0, NULL, 1L) AS key", "if(id % 4 < 2, 1, -1) AS d")
    chunks = sequence.chunked(rows, ["id"], ["key"]).groupBy("_pid").count().collect()
    assert len(chunks) > 12 and max(r["count"] for r in chunks) < 200
    counters = {}
    for r in sorted(sequence.counter_changes(rows, "key", ["id"], "d").collect(), key=lambda r: r.id):
        assert r.before == counters.get(r.key, 0)
        counters[r.key] = max(r.before + r.d, 0)
        assert r.after == counters[r.key]
