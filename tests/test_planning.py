"""Planning and archive jobs against SQL, and laws that a replay in plain Python checks."""

import datetime as dt
import random

import pytest

from tests.oracle import check_against_sql
from toolcrib.operators import archive, lending, planning
from toolcrib.operators.custody import current_holders
from toolcrib.operators.sequence import chunked, counter_changes, counter_effects
from toolcrib.plans import archive_jobs, planning_jobs
from toolcrib.schemas import LEDGER, TOOLS

CASES = {
    "tool_purchase_plan": (planning_jobs.tool_purchase_plan, planning_jobs.TOOL_PURCHASE_PLAN_SQL,
                           ["id", "name", "quantity", "peak_out", "units_short"]),
    "category_units_out_by_day": (planning_jobs.category_units_out_by_day, planning_jobs.CATEGORY_UNITS_OUT_BY_DAY_SQL,
                                  ["day", "category", "units_out", "items_out"]),
    "items_borrowed_together": (planning_jobs.items_borrowed_together, planning_jobs.ITEMS_BORROWED_TOGETHER_SQL,
                                ["rank", "tool_a", "tool_b", "name_a", "name_b", "together"]),
    "archive_ledger": (archive_jobs.archive_ledger, archive_jobs.ARCHIVE_LEDGER_SQL,
                       ["tool_id", "archived_rows", "kept_rows", "opening_out", "opening_holder"]),
}


@pytest.fixture
def small_chunks(spark):
    """Partitions stay small, so one item's rows are split over many of them."""
    keys = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "30"}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, folder, name):
    base_dir = request.getfixturevalue(folder)
    job, sql, columns = CASES[name]
    check_against_sql(job(spark, base_dir), base_dir, sql, label=name, columns=columns)


def _replay(steps, start):
    """The counter after each step, and its highest value right after a +1."""
    values, peaks = [start], []
    for step in steps:
        values.append(values[-1] + 1 if step > 0 else max(values[-1] - 1, 0) if step < 0 else values[-1])
        peaks += [values[-1]] if step > 0 else []
    return values, max(peaks, default=None)


def _given(start, shift, least):
    """The numbers that an effect sets for this start."""
    return [x for x in (None if shift is None else start + shift, least) if x is not None]


def test_counter_of_a_split_item_from_any_start(small_chunks):
    rng = random.Random(8)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 1, 0, -1, -1])) for i in range(4000)]
    rows += [(5000, 4, -1), (5001, 5, 1), (5002, 6, 0)]
    frame = small_chunks.createDataFrame(rows, "id long, key long, d int")
    assert chunked(frame.where("key = 1"), ["id"], ["key"]).select("_pid").distinct().count() > 3
    effects = {r.key: r for r in counter_effects(frame, "key", ["id"], "d").collect()}
    changes = {r.id: (r.before, r.after) for r in counter_changes(frame, "key", ["id"], "d").collect()}
    for key in range(1, 7):
        mine = [r for r in rows if r[1] == key]
        e = effects[key]
        for start in (-5, 0, 3, 90):
            values, peak = _replay([r[2] for r in mine], start)
            assert max(_given(start, e["shift"], e["least"])) == values[-1]
            assert max(_given(start, e.peak_shift, e.peak_least), default=None) == peak
        values, _ = _replay([r[2] for r in mine], 0)
        assert [changes[r[0]] for r in mine] == list(zip(values, values[1:]))


def test_kept_rows_continue_from_the_balances(spark, sf01, tmp_path):
    paths = archive_jobs.run_archive(spark, sf01, str(tmp_path))
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    ledger = spark.read.schema(LEDGER).parquet(f"{sf01}/ledger.parquet")
    both = tables["archive"].unionByName(tables["ledger"])
    assert both.count() == ledger.count() and both.exceptAll(ledger).isEmpty()
    resumed = archive.custody_from_balances(tables["opening_balances"], tables["ledger"])
    whole = lending.replayed_counters(ledger).join(current_holders(ledger), "tool_id")
    assert resumed.count() == whole.count() and resumed.exceptAll(whole.select("tool_id", "ledger_out", "holder")).isEmpty()


def test_large_baskets_are_looked_up(spark, monkeypatch):
    monkeypatch.setattr(planning, "BASKET_PART", 7)
    rng = random.Random(2)
    day = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    carts = {(f"u{u}", d): rng.sample(range(1, 60), 40 if u == 0 else rng.randint(1, 12)) for u in range(9) for d in range(30)}
    rows = [(0, item, user, "check_out", day + dt.timedelta(days=d)) for (user, d), items in carts.items() for item in items]
    want = {}
    for items in carts.values():
        for a in items:
            for b in items:
                if a < b:
                    want[a, b] = want.get((a, b), 0) + 1
    got = planning.borrowed_together(spark.createDataFrame([], TOOLS), spark.createDataFrame(rows, LEDGER), 20)
    best = sorted(want, key=lambda p: (-want[p], p))[:20]
    assert [(r.tool_a, r.tool_b, r.together) for r in got.orderBy("rank").collect()] == [(*p, want[p]) for p in best]
