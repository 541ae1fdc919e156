"""Estimates and samples against exact answers, within their stated tolerances."""

import math

import pytest

from toolcrib.plans import reports as R
from tests.oracle import duckdb_for


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_borrowers_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r.tool_id: r.borrowers_est for r in R.approx_distinct_borrowers(spark, d).collect()}
    exact = dict(duckdb_for(d).execute(
        "SELECT tool_id, count(DISTINCT CASE WHEN action = 'check_out' THEN user_name END) "
        "FROM ledger WHERE tool_id IS NOT NULL GROUP BY tool_id").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_loan_quantiles_are_real_loans_near_their_rank(spark, request, folder):
    d = request.getfixturevalue(folder)
    con = duckdb_for(d)
    hours = {}
    for cat, h in con.execute(f"SELECT category, hours FROM ({R._LOANS_SQL})").fetchall():
        hours.setdefault(cat, []).append(h)
    rows = R.approx_loan_duration_quantiles(spark, d).collect()
    assert {r.category for r in rows} == set(hours)
    for r in rows:
        hs = sorted(hours[r.category])
        n = len(hs)
        assert r.loans == n
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(hs) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-12)]
            assert ranks, (r.category, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_sample_size_and_rows(spark, request, folder):
    d = request.getfixturevalue(folder)
    con = duckdb_for(d)
    n = con.execute("SELECT count(*) FROM ledger").fetchone()[0]
    sample = R.sampled_ledger_audit(spark, d)
    rows = sample.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert len({r.id for r in rows}) == len({(r.id, r.tool_id, r.user_name, r.action, r.ts) for r in rows})
    again = R.sampled_ledger_audit(spark, d).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
