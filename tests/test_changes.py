"""Table changes on hand-worked rows, and where photo bytes may travel."""

import datetime as dt

import pytest

from toolcrib.operators import changes
from toolcrib.plans import catalog_jobs, lending_jobs
from toolcrib.schemas import ITEM_COLS, NOTES, PHOTO_COLS, SPECS, TOOLS, USERS
from toolcrib.sources import tables
from tests.test_plans import plan_text

NOON = dt.datetime(2024, 3, 1, 12)


@pytest.mark.parametrize("job", [catalog_jobs.upsert_tools_by_name, catalog_jobs.edit_tools_by_id,
                                 catalog_jobs.delete_tools, lending_jobs.check_out_batch, lending_jobs.check_in_batch],
                         ids=lambda f: f.__name__)
def test_photos_stay_out_of_exchanges(spark, sf001, monkeypatch, job):
    plans, write = {}, tables.write_snapshot

    def record(df, path, *args, **kwargs):
        plans[path.rsplit("/", 1)[1]] = plan_text(df)
        return write(df, path, *args, **kwargs)

    for module in (tables, catalog_jobs, lending_jobs):
        monkeypatch.setattr(module, "write_snapshot", record)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job(spark, sf001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange" in plans["tools"] and "image_full" in plans["tool_photos"]
    for plan in plans.values():
        assert not any("image_" in node for node in plan.split("\n\n") if "Exchange" in node.split("\n")[0])


def test_catalog_batch_keeps_photos(spark, tmp_path, sf001):
    paths = catalog_jobs.run_catalog_changes(spark, sf001, str(tmp_path / "batch"))
    before = {r.id: tuple(r)[1:] for r in tables.read_table(spark, sf001, "tools", ["id", *PHOTO_COLS]).collect()}
    after = spark.read.schema(TOOLS).parquet(paths["tools"]).select("id", *PHOTO_COLS).collect()
    assert any(r.image_full for r in after)
    assert all(tuple(r)[1:] == before.get(r.id, (None, None)) for r in after)


def test_photos_join_their_items(spark):
    items = spark.createDataFrame([(1, "Saw", None, 1, 0), (2, "Drill", None, 1, 0), (None, "?", None, 1, 0)],
                                  "id long, name string, category string, quantity int, current_out int")
    photos = spark.createDataFrame([(1, b"a", None), (1, b"a", None), (3, b"c", b"c"), (None, b"d", b"d"), (2, None, None)],
                                   "id long, image_full binary, image_thumb binary")
    full = changes.with_photos(items, photos)
    assert full.columns == ITEM_COLS + PHOTO_COLS
    assert {(r.name, r.image_full) for r in full.collect()} == {("Saw", b"a"), ("Drill", None), ("?", None)} and full.count() == 3


def test_clear_photos(spark):
    tools = spark.createDataFrame([(1, "Saw", None, 1, 0, b"a", b"b"), (2, "Drill", None, 1, 0, b"c", b"d")], TOOLS)
    listed = spark.createDataFrame([(1,), (1,), (9,), (None,)], "tool_id long")
    out = {r.id: (r.image_full, r.image_thumb) for r in changes.clear_photos(tools, listed).collect()}
    assert out == {1: (None, None), 2: (b"c", b"d")}


def test_delete_users_by_exact_name(spark):
    users = spark.createDataFrame([(1, "Kim", ""), (2, "kim", ""), (3, None, ""), (4, "Lee ", "")], USERS)
    gone = spark.createDataFrame([("Kim",), ("Lee",), (None,)], "name string")
    assert {r.id for r in changes.delete_users(users, gone).collect()} == {2, 3, 4}


def test_append_notes(spark):
    # Made-up notes.
    entries = spark.createDataFrame([(1, "extra", "Kim", " two bolts\n"), (2, "bag", None, "red bag"), (3, "extra", "Kim", "\t"),
                                     (4, None, "Lee", None)], "seq long, which string, user_name string, entry string")
    added, rejected = changes.append_notes(entries, NOON)
    rows = changes.notes_with_ids(added, 10)
    assert rows.columns == NOTES.fieldNames()
    assert sorted(map(tuple, rows.collect())) == [(11, "extra", "Kim", "two bolts", NOON), (12, "bags", None, "red bag", NOON)]
    assert {r.seq for r in rejected.collect()} == {3, 4}


def test_defaults_fill_omitted_columns_only(spark):
    rows = spark.createDataFrame([("a", None)], "name string, quantity int")
    row = changes.apply_defaults(rows, SPECS["supplies"], NOON).first()
    assert (row.name, row.quantity, row.reorder_threshold, row.location, row.created_at) == ("a", None, 0, None, NOON)
    assert changes.apply_defaults(rows, SPECS["supplies"]).first().created_at > NOON


def test_seeding(spark):
    have = spark.createDataFrame([("x", "Ladders"), ("y", None)], "id string, name string")
    seed = spark.createDataFrame([("Ladders",), ("Drills",), ("Drills",), (None,)], "name string")
    assert [r.name for r in changes.seed_table(have, seed, "name").collect()] == ["Drills"]
    added = changes.seed_table(have, seed).collect()
    assert len(added) == len({r.id for r in added}) == 4


def test_set_null_on_delete(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, category_id string")
    gone = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    out = {r.id: r.category_id for r in changes.set_null_on_delete(child, gone, "category_id").collect()}
    assert out == {1: None, 2: "b", 3: None}
