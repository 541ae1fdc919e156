"""The chunked fold splits a hot item across tasks and still equals the sequential fold."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from toolcrib.operators import fold_chunks, lending
from toolcrib.operators.sequence import chunked
from toolcrib.plans import lending_jobs as L
from toolcrib.schemas import LEDGER, REQUESTS, TOOLS
from tests.oracle import assert_same_rows, check_against_sql, spark_rows


@pytest.fixture(params=["24", "200"])
def many_chunks(spark, request):
    # 200 partitions leave a few clicks per chunk, so chunk starts often fall right
    # before a check-in that depends on the unknown start holder.
    keys = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": request.param}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def _case(spark, seed, quantity=3, stored=5):
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    # Item 1 is hot; its counter starts drifted above its stock.
    tools = [(1, "hot", "Ladders", quantity, stored, None, None), (2, "b", "Ladders", 1, 0, None, None),
             (3, "c", "Ladders", 0, 0, None, None), (4, "d", "Ladders", None, None, None, None),
             (5, "e", "Ladders", 2, -1, None, None)]
    users = ["ana", "bo", "cy", "dee", None, "Guest"]
    actions = ["check_out"] * 5 + ["check_in"] * 5 + ["return", None]
    rows = []
    for i in range(3000):
        tool = 1 if rng.random() < 0.7 else rng.choice([2, 3, 4, 5, 9])
        ts = t0 + dt.timedelta(minutes=rng.randint(0, 2000))
        rows.append((i + 1, tool, rng.choice(users), rng.choice(actions), rng.choice([False] * 6 + [True, None]), ts))
    ledger = [(1, 1, "cy", "check_out", t0 - dt.timedelta(days=1)), (2, 5, "bo", "check_in", t0)]
    return (spark.createDataFrame(tools, TOOLS), spark.createDataFrame(ledger, LEDGER),
            spark.createDataFrame(rows, REQUESTS), tools, ledger, rows)


def _sequential(tools, ledger, rows, guarded):
    stock = {t[0]: (t[3] or 0, t[4] or 0) for t in tools}
    last = {}
    for lid, tid, user, action, ts in ledger:
        if tid is not None and (tid not in last or (ts, lid) > last[tid][0]):
            last[tid] = ((ts, lid), user if action == "check_out" else None)
    state = {t: [stock[t][1], last.get(t, (None, None))[1]] for t in stock}
    out = []
    for rid, tid, user, action, admin, ts in sorted(rows, key=lambda r: (r[5], r[0])):
        if action not in ("check_out", "check_in"):
            res = "invalid_action"
        elif tid not in stock:
            res = "unknown_item" if action == "check_out" or guarded else "ok"
        elif action == "check_out":
            res = "no_stock" if state[tid][0] >= stock[tid][0] else "ok"
            if res == "ok":
                state[tid] = [state[tid][0] + 1, user]
        elif not guarded:
            res, state[tid] = "ok", [max(state[tid][0] - 1, 0), None]
        elif state[tid][0] <= 0:
            res = "nothing_out"
        elif admin is True or (user is not None and user == state[tid][1]):
            res, state[tid] = "ok", [state[tid][0] - 1, None]
        else:
            res = "not_holder"
        known = tid in stock
        out.append((rid, tid, user, action, admin, ts.replace(tzinfo=None), res,
                    state[tid][0] if known else None, state[tid][1] if known else None))
    return out


@pytest.mark.parametrize("guarded", [True, False])
@pytest.mark.parametrize("seed", [1, 2])
def test_chunked_fold_equals_sequential(many_chunks, guarded, seed):
    spark = many_chunks
    tools, ledger, requests, t_rows, l_rows, r_rows = _case(spark, seed)
    known = requests.where(F.col("tool_id") == 1).withColumn("_q", F.lit(3))
    assert chunked(known, ["ts", "id"], ["tool_id"]).select("_pid").distinct().count() > 3
    got = spark_rows(lending.apply_requests(tools, ledger, requests, guarded=guarded))
    assert_same_rows(got, _sequential(t_rows, l_rows, r_rows, guarded), label="fold")


@pytest.mark.parametrize("guarded", [True, False])
@pytest.mark.parametrize("stored", [-3, 395])
def test_hot_item_with_many_units_is_split_too(many_chunks, guarded, stored):
    tools, ledger, requests, t_rows, l_rows, r_rows = _case(many_chunks, 3, 400, stored)
    got = spark_rows(lending.apply_requests(tools, ledger, requests, guarded=guarded))
    assert_same_rows(got, _sequential(t_rows, l_rows, r_rows, guarded), label="fold")


@pytest.mark.parametrize("guarded", [True, False])
def test_real_batch_split_into_chunks_matches_sql(many_chunks, sf01, guarded):
    job = L.apply_lending_batch if guarded else L.apply_requests_unguarded
    sql = L.APPLY_LENDING_BATCH_SQL if guarded else L.APPLY_REQUESTS_UNGUARDED_SQL
    check_against_sql(job(many_chunks, sf01), sf01, sql, label="split batch")


@pytest.mark.parametrize("quantity", [0, 50])
def test_work_grows_with_the_clicks(quantity):
    # Made-up clicks, each by a user of its own. Copying every start state at each click would take hours.
    clicks = 100_000
    runs = fold_chunks.Runs(0, 60, quantity, guarded=True)
    began = time.monotonic()
    for i in range(clicks):
        runs.click("check_in" if i % 3 else "check_out", f"user {i}", False)
    assert sum(1 for _ in runs.ends()) >= clicks // 2
    assert time.monotonic() - began < 30
