"""Suggested categories and merged items: against plain Python and SQL, and the laws they promise."""

import math
import re
from collections import Counter

import pytest

from tests.oracle import check_against_sql
from toolcrib.functions.categories import CATEGORY_NAMES
from toolcrib.operators import filing, merging
from toolcrib.plans import catalog_jobs
from toolcrib.schemas import TOOLS


def _items(spark, rows):
    return spark.createDataFrame([(i, name, category, 1, 0, None, None) for i, name, category in rows], TOOLS)


def test_most_items_are_filed_where_they_stand(spark, sf01):
    rows = catalog_jobs.suggest_item_categories(spark, sf01).collect()
    taught = [r for r in rows if r.category in CATEGORY_NAMES]
    assert len(taught) >= 1000 and sum(r.suggested == r.category for r in taught) >= 0.9 * len(taught)
    assert all(r.suggested in CATEGORY_NAMES for r in rows)


def test_equals_counting_the_other_items_in_python(spark, odd):
    tools = spark.read.schema(TOOLS).parquet(f"{odd}/tools.parquet").select("id", "name", "category")
    rows = [r for r in tools.collect() if r.name and r.name.strip()]
    words = {r.id: re.findall(r"[^\W\d_]+", r.name.lower()) for r in rows}
    vocabulary = len({w for ws in words.values() for w in ws}) + 1
    counts = {c: Counter(w for r in rows if r.category == c for w in words[r.id]) for c in CATEGORY_NAMES}
    items = Counter(r.category for r in rows)
    got = {r.id: r.suggested for r in filing.suggest_categories(tools).collect()}
    assert set(got) == set(words)
    for row in rows[:300]:
        scores = []
        for c in CATEGORY_NAMES:
            own = Counter(words[row.id]) if row.category == c else Counter()
            total = counts[c].total() - own.total() + 0.1 * vocabulary
            scores.append(math.log(items[c] - (row.category == c) + 0.1) + sum(
                math.log((counts[c][w] - own[w] + 0.1) / total) for w in words[row.id]))
        assert scores[CATEGORY_NAMES.index(got[row.id])] == pytest.approx(max(scores), abs=1e-6), row.name


def test_own_category_has_no_say(spark):
    others = [(1, "step ladder", "Ladders"), (2, "claw hammer", "Hand Tools"), (3, "cord", None), (4, " ", "Ladders"),
              (5, None, "Ladders"), (6, "99", "Site Safety")]
    for category in (None, "Power Tools", "Hand Tools", "elsewhere"):
        got = {r.id: r.suggested for r in filing.suggest_categories(_items(spark, [*others, (7, "big ladder", category)])).collect()}
        assert got[7] == "Ladders" and set(got) == {1, 2, 3, 6, 7}
    alone = filing.suggest_categories(_items(spark, [(1, "step ladder", "Ladders"), (2, "cord", None)])).collect()
    assert {r.id: r.suggested for r in alone} == {1: None, 2: "Ladders"}
    assert filing.suggest_categories(_items(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_merge_matches_sql(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    check_against_sql(catalog_jobs.merge_duplicate_tools(spark, base_dir), base_dir, catalog_jobs.MERGE_DUPLICATE_TOOLS_SQL,
                      columns=["id", "name", "category", "quantity", "current_out", "removed", "ledger_rows", "holder"])


def test_merge_loses_nothing_and_has_no_second_effect(spark, sf01, tmp_path):
    paths = catalog_jobs.run_merge(spark, sf01, str(tmp_path))
    after = {name: spark.read.parquet(path) for name, path in paths.items()}
    before = {name: spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("tools", "ledger")}
    removed = after["surviving_ids"].count()
    assert removed and after["tools"].count() == before["tools"].count() - removed
    assert after["ledger"].select("id").exceptAll(before["ledger"].select("id")).isEmpty()
    assert after["ledger"].count() == before["ledger"].count()
    assert after["ledger"].join(after["surviving_ids"], after["ledger"].tool_id == after["surviving_ids"].removed_id).isEmpty()
    assert merging.merged_groups(after["tools"]).isEmpty()


def test_merged_values(spark):
    tools = spark.createDataFrame([(4, "Saw ", "Ladders", None, 2, b"x", None), (2, " sAW", "Hand Tools", 5, None, b"y", None),
                                   (3, "Saw", None, 7, 1, None, None), (5, " ", None, 1, 1, None, None)], TOOLS)
    groups = merging.merged_groups(tools)
    removed = merging.surviving_ids(tools, groups)
    assert {tuple(r) for r in removed.collect()} == {(3, 2), (4, 2)}
    merged = {r.id: r for r in merging.merge_items(tools, groups, removed).collect()}
    assert set(merged) == {2, 5}
    assert tuple(merged[2]) == (2, " sAW", "Ladders", None, 3, b"y", None)
