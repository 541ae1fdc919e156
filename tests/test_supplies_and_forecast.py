"""Restocking, supply mentions and demand forecasts against plain Python, and the laws they promise."""

import datetime as dt
import random

import pytest

from toolcrib.functions.text import WHITESPACE
from toolcrib.operators import forecast, supplies
from toolcrib.plans import planning_jobs
from toolcrib.schemas import LEDGER, NOTES, SUPPLIES, TOOLS


def plain_plan(rows):
    """Serve each lacking stock in turn from the sparing ones."""
    plan = []
    for name in {r.name.strip(WHITESPACE).lower() for r in rows}:
        same = sorted((r for r in rows if r.name.strip(WHITESPACE).lower() == name), key=lambda r: r.id.encode())
        spare = [[r, r.quantity - r.reorder_threshold] for r in same if r.quantity > r.reorder_threshold]
        for to in (r for r in same if r.quantity < r.reorder_threshold):
            lack, line = to.reorder_threshold - to.quantity, 0
            while lack:
                source, free = next((s for s in spare if s[1]), (None, lack))
                units, line = min(lack, free), line + 1
                lack -= units
                if source:
                    next(s for s in spare if s[1])[1] -= units
                plan.append((to.id, line, to.location, source and source.id, source and source.location, units))
    return sorted(plan, key=str)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_restock_plan(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{base_dir}/supplies.parquet").collect()
    assert sorted(map(tuple, planning_jobs.restock_supplies(spark, base_dir).collect()), key=str) == plain_plan(rows)


def test_restock_many_stocks_of_one_supply(spark):
    rng = random.Random(4)
    rows = [(f"{i:04}", rng.choice(["tape", " Tape", "glue"]), None, rng.randint(-5, 30), rng.randint(0, 25), f"L{i}", None, None)
            for i in range(600)]
    table = spark.createDataFrame(rows, SUPPLIES)
    assert sorted(map(tuple, supplies.restock_plan(table).collect()), key=str) == plain_plan(table.collect())
    assert supplies.restock_plan(table.limit(0)).count() == 0


def plain_words(text):
    return [w for w in (w.strip(supplies.PUNCTUATION) for w in (text or "").lower().split()) if w]


def plain_mentions(notes, names):
    known = {tuple(plain_words(n)) for n in names} - {()}
    longest = max(map(len, known), default=0)
    for note in notes:
        words, at, end = plain_words(note.entry), 0, 0
        while at < len(words):
            n = next((n for n in range(longest, 0, -1) if tuple(words[at:at + n]) in known and at + n <= len(words)), 0)
            if n:
                before = words[at - 1] if at > end else ""
                units = int(before) if before.isascii() and before.isdigit() and len(before) <= 4 else 1
                yield note.id, at + 1, note.log, note.user_name, note.ts, " ".join(words[at:at + n]), units
                end = at + n
            at += n or 1


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_supply_mentions(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    notes = spark.read.parquet(f"{base_dir}/notes.parquet").collect()
    names = [r.name for r in spark.read.parquet(f"{base_dir}/supplies.parquet").select("name").distinct().collect()]
    want = sorted(plain_mentions(notes, names), key=str)
    assert want and sorted(map(tuple, planning_jobs.extract_supply_use(spark, base_dir).collect()), key=str) == want


def test_longest_mention_and_units(spark):
    # Made-up log entries.
    notes = spark.createDataFrame([(1, "extra", "ana", "Took 12 rolls:  3 Wood  Screws, wood glue 5 glue!", None), (2, "bags", None, None, None),
                                   (3, "bags", "bo", "wood 2 Tape 4 12345 tape", None)], NOTES)
    stock = spark.createDataFrame([(str(i), n, None, 1, 1, None, None, None) for i, n in enumerate(
        ["wood", "Wood screws", "glue", "screws wood", "(tape)", "TAPE 4", "!"])], SUPPLIES)
    got = [(r.note_id, r.position, r.supply, r.units) for r in supplies.supply_mentions(notes, stock).orderBy("note_id", "position").collect()]
    assert got == [(1, 5, "wood screws", 3), (1, 7, "wood", 1), (1, 8, "glue", 1), (1, 10, "glue", 5),
                   (3, 1, "wood", 1), (3, 3, "tape 4", 2), (3, 6, "tape", 1)]
    assert supplies.supply_mentions(notes, stock.limit(0)).count() == 0


def test_forecast_is_nearly_as_good_as_the_mean_or_better(spark, sf01):
    rows = planning_jobs.forecast_category_demand(spark, sf01)
    assert rows.columns == ["cutoff", "category", "week_start", "forecast", "actual"]
    rows = rows.collect()
    assert len({(r.cutoff, r.category, r.week_start) for r in rows}) == len(rows) and all(r.forecast >= 0 for r in rows)
    tools = spark.read.parquet(f"{sf01}/tools.parquet")
    ledger = spark.read.parquet(f"{sf01}/ledger.parquet")
    cutoff = planning_jobs.QUARTERS[0]
    proof = forecast.forecast_demand(forecast.weekly_demand(tools, ledger, cutoff), cutoff, True).collect()
    assert sum(abs(r.forecast - r.actual) for r in proof) <= 1.2 * sum(abs(r["mean"] - r.actual) for r in proof)
    past = ledger.where(ledger.ts < cutoff)
    blind = forecast.forecast_demand(forecast.weekly_demand(tools, past, cutoff), cutoff, True)
    assert {(r.category, r.week_start, round(r.forecast, 6)) for r in blind.collect()} == {
        (r.category, r.week_start, round(r.forecast, 6)) for r in proof}


def test_steady_growth_is_continued(spark):
    cutoff = planning_jobs.QUARTERS[0]
    rows = [(0, 1, "ana", "check_out", cutoff - dt.timedelta(weeks=week, hours=-1)) for week in range(1, 61) for _ in range(2 * (61 - week))]
    tools = spark.createDataFrame([(1, "a", "Ladders", 1, 0, None, None)], TOOLS)
    demand = forecast.weekly_demand(tools, spark.createDataFrame(rows, LEDGER), cutoff)
    got = forecast.forecast_demand(demand, cutoff, False).orderBy("week_start").collect()
    assert [r.forecast for r in got] == pytest.approx([2.0 * (61 + week) for week in range(13)])
