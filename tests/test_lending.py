"""Lending jobs against SQL, plus a hand-worked batch with known outcomes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from toolcrib.operators import lending
from toolcrib.plans import lending_jobs as L
from toolcrib.schemas import LEDGER, REQUESTS, TOOLS
from tests.oracle import check_against_sql

CASES = {
    "stock_check": (L.stock_check, L.STOCK_CHECK_SQL, ["id", "tool_id", "status"]),
    "allowed_actions": (L.allowed_actions, L.ALLOWED_ACTIONS_SQL,
                        ["tool_id", "user_name", "is_admin", "may_check_out", "may_check_in"]),
    "check_out_batch": (L.check_out_batch, L.CHECK_OUT_BATCH_SQL, ["id", "tool_id", "outcome", "out_after"]),
    "check_in_batch": (L.check_in_batch, L.CHECK_IN_BATCH_SQL, ["tool_id", "check_ins", "out_before", "out_after"]),
    "apply_lending_batch": (L.apply_lending_batch, L.APPLY_LENDING_BATCH_SQL, lending.OUTCOME_COLS),
    "apply_requests_unguarded": (L.apply_requests_unguarded, L.APPLY_REQUESTS_UNGUARDED_SQL, lending.OUTCOME_COLS),
    "outstanding_from_ledger": (L.outstanding_from_ledger, L.OUTSTANDING_FROM_LEDGER_SQL, ["id", "tool_id", "out_after"]),
    "counter_drift_report": (L.counter_drift_report, L.COUNTER_DRIFT_REPORT_SQL,
                             ["id", "name", "stored_out", "ledger_out", "drift"]),
    "late_requests_report": (L.late_requests_report, L.LATE_REQUESTS_REPORT_SQL,
                             ["id", "tool_id", "ts", "ledger_last_ts"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_lending_matches_sql(spark, sf01, name):
    job, sql, cols = CASES[name]
    check_against_sql(job(spark, sf01), sf01, sql, label=name, columns=cols)


@pytest.mark.parametrize("name", sorted(CASES))
def test_lending_matches_sql_on_odd_rows(spark, odd, name):
    job, sql, cols = CASES[name]
    check_against_sql(job(spark, odd), odd, sql, label=name, columns=cols)


def _worked_case(spark):
    t0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    tools = spark.createDataFrame(
        [(1, "a", "Ladders", 1, 0, None, None), (2, "b", "Ladders", 2, 0, None, None),
         (3, "c", "Ladders", 0, 0, None, None), (4, "d", "Ladders", 1, 3, None, None)], TOOLS)
    clicks = [(1, "ana", "check_out"), (1, "bo", "check_out"), (1, "bo", "check_in"), (1, "ana", "check_in"),
              (2, "ana", "check_out"), (2, "bo", "check_out"), (2, "bo", "check_in"), (2, "ana", "check_in"),
              (3, "ana", "check_out"), (4, "ana", "check_out"), (4, "cy", "check_in"),
              (9, "ana", "check_out"), (9, "ana", "check_in"), (1, "bo", "check_out")]
    rows = [(i + 1, tool, user, action, user == "cy", t0 + dt.timedelta(minutes=i))
            for i, (tool, user, action) in enumerate(clicks)]
    # The first click is re-delivered later; it must count once.
    rows.append(rows[0])
    requests = spark.createDataFrame(rows, REQUESTS)
    ledger = spark.createDataFrame([], LEDGER)
    return tools, ledger, requests


def test_worked_batch_unguarded(spark):
    tools, ledger, requests = _worked_case(spark)
    out = {r.id: r for r in lending.apply_requests(tools, ledger, requests, guarded=False).collect()}
    assert len(out) == 14
    expected = ["ok", "no_stock", "ok", "ok", "ok", "ok", "ok", "ok", "no_stock", "no_stock", "ok",
                "unknown_item", "ok", "ok"]
    assert [out[i].outcome for i in range(1, 15)] == expected
    assert out[4].out_after == 0
    final = {r.tool_id: (r.out_after, r.holder_after)
             for r in lending.final_counters(lending.apply_requests(tools, ledger, requests, False)).collect()}
    assert final == {1: (1, "bo"), 2: (0, None), 3: (0, None), 4: (2, None)}


def test_worked_batch_guarded(spark):
    tools, ledger, requests = _worked_case(spark)
    res = lending.apply_requests(tools, ledger, requests, guarded=True)
    out = {r.id: r for r in res.collect()}
    expected = ["ok", "no_stock", "not_holder", "ok", "ok", "ok", "ok", "not_holder", "no_stock", "no_stock",
                "ok", "unknown_item", "unknown_item", "ok"]
    assert [out[i].outcome for i in range(1, 15)] == expected
    final = {r.tool_id: (r.out_after, r.holder_after) for r in lending.final_counters(res).collect()}
    assert final == {1: (1, "bo"), 2: (1, None), 3: (0, None), 4: (2, None)}


def test_replay_matches_plain_loop(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    actions = ["check_in", "check_out", "check_out", None, "check_in", "check_in", "check_in", "check_out",
               "bogus", "check_out", "check_in"]
    rows = [(i + 1, 7, "u", a, t0 + dt.timedelta(hours=i) if i != 4 else None) for i, a in enumerate(actions)]
    got = {r.id: r.out_after for r in lending.outstanding_from_ledger(spark.createDataFrame(rows, LEDGER)).collect()}
    ordered = sorted(rows, key=lambda r: (r[4] is None, r[4] or t0, r[0]))
    out, want = 0, {}
    for rid, _, _, a, _ in ordered:
        out = out + 1 if a == "check_out" else max(out - 1, 0) if a == "check_in" else out
        want[rid] = out
    assert got == want


def test_request_batch_writes_consistent_outputs(spark, sf001):
    from toolcrib.session import run_dir
    out_dir = run_dir(spark, "test-batch")
    paths = L.run_request_batch(spark, sf001, out_dir, guarded=True)
    outcomes = spark.read.parquet(paths["outcomes"])
    inc = spark.read.parquet(paths["ledger_increment"])
    assert inc.count() == outcomes.where(F.col("outcome") == "ok").count()
    ids = [r.id for r in inc.orderBy("id").collect()]
    base = spark.read.parquet(f"{sf001}/ledger.parquet").agg(F.max("id")).first()[0]
    assert ids == list(range(base + 1, base + 1 + len(ids)))
    tools = spark.read.parquet(paths["tools"])
    assert tools.count() == spark.read.parquet(f"{sf001}/tools.parquet").count()
