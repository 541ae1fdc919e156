"""Catalog change jobs against SQL, plus the laws they promise."""

import pytest
from pyspark.sql import functions as F

from toolcrib.operators import changes
from toolcrib.plans import catalog_jobs as C
from toolcrib.schemas import TOOL_UPSERTS, TOOLS
from tests.oracle import check_against_sql

CASES = {
    "upsert_tools_by_name": (C.upsert_tools_by_name, C.UPSERT_TOOLS_BY_NAME_SQL,
                             ["name", "id", "category", "quantity", "current_out", "is_new"]),
    "edit_tools_by_id": (C.edit_tools_by_id, C.EDIT_TOOLS_BY_ID_SQL, ["seq", "tool_id", "outcome"]),
    "delete_tools": (C.delete_tools, C.DELETE_TOOLS_SQL,
                     ["tool_id", "existed", "history_deleted", "ledger_rows_removed"]),
    "apply_catalog_changes": (C.apply_catalog_changes, C.APPLY_CATALOG_CHANGES_SQL,
                              ["id", "name", "category", "quantity", "current_out"]),
    "load_catalog_snapshot": (C.load_catalog_snapshot, C.LOAD_CATALOG_SNAPSHOT_SQL, ["id", "quantity", "reason"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_catalog_change_matches_sql(spark, sf01, name):
    job, sql, cols = CASES[name]
    check_against_sql(job(spark, sf01), sf01, sql, label=name, columns=cols)


@pytest.mark.parametrize("name", sorted(CASES))
def test_catalog_change_matches_sql_on_odd_rows(spark, odd, name):
    job, sql, cols = CASES[name]
    check_against_sql(job(spark, odd), odd, sql, label=name, columns=cols)


def test_upsert_keeps_identity_and_is_idempotent(spark):
    tools = spark.createDataFrame([(1, "Saw", "Power Tools", 1, 1, b"x", b"y")], TOOLS)
    ups = spark.createDataFrame([(1, " Saw ", "Ladders", 5), (2, "Saw", "Hand Tools", 2),
                                 (3, "saw", "Hand Tools", 4), (4, " \t", "Hand Tools", 9)], TOOL_UPSERTS)
    result, once = changes.upsert_items(tools, ups, 1)
    got = {r.name: r for r in result.collect()}
    assert set(got) == {"Saw", "saw"}
    assert (got["Saw"].id, got["Saw"].quantity, got["Saw"].is_new) == (1, 2, False)
    assert got["saw"].is_new and got["saw"].id > 1
    saw = once.where(F.col("id") == 1).first()
    assert (saw.category, saw.quantity, saw.current_out, saw.image_full) == ("Hand Tools", 2, 1, b"x")
    _, twice = changes.upsert_items(once, ups, 100)
    key = ["id", "name", "category", "quantity", "current_out"]
    assert sorted(once.select(*key).collect()) == sorted(twice.select(*key).collect())


def test_evolve_schema_is_idempotent(spark, sf001):
    tools = spark.read.parquet(f"{sf001}/tools.parquet")
    old = tools.drop("image_full", "image_thumb")
    once = changes.evolve_schema(old, TOOLS)
    assert once.schema == changes.evolve_schema(once, TOOLS).schema
    assert once.columns == TOOLS.fieldNames()
    assert once.where(F.col("image_full").isNotNull()).count() == 0


def test_first_write_of_a_name_wins_and_rerun_adds_nothing(spark):
    from toolcrib.schemas import USERS
    users = spark.createDataFrame([(1, "Bo", "1234")], USERS)
    new = spark.createDataFrame([(5, " ana ", None), (7, "ana", "9999"), (3, "Ana", ""), (9, "Bo", None),
                                 (11, " \t", "1")], "seq long, name string, pin string")
    added = changes.users_to_add(users, new)
    assert sorted(map(tuple, added.collect())) == [("Ana", "", 3), ("ana", "", 5)]
    roster = changes.with_added_users(users, added, 1)
    assert sorted(map(tuple, roster.collect())) == [(1, "Bo", "1234"), (2, "Ana", ""), (3, "ana", "")]
    assert changes.users_to_add(roster, new).count() == 0


def test_merge_by_key_upserts_moves_and_reruns(spark, tmp_path):
    import datetime as dt
    from toolcrib.schemas import LEDGER
    d1, d2 = dt.datetime(2026, 1, 1, 10, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 2, 10, tzinfo=dt.timezone.utc)
    base = spark.createDataFrame([(1, 5, "ana", "check_out", d1), (2, 5, "ana", "check_in", d1),
                                  (3, 6, "bo", "check_out", d2), (4, None, None, None, None)], LEDGER)
    table = str(tmp_path / "ledger_by_day")
    changes.write_partitioned(base.withColumn("day", F.to_date("ts")), table, "day", "id")
    inc = spark.createDataFrame([(1, 5, "ana", "check_out", d1),        # unchanged copy
                                 (2, 5, "cy", "check_in", d2),         # changed and moved to another day
                                 (5, 7, "dee", "check_out", d2)], LEDGER).withColumn("day", F.to_date("ts"))
    assert changes.merge_by_key(spark, table, inc, "id", "day", str(tmp_path / "stage1")) is True
    got = sorted((r.id, r.user_name, str(r.day)) for r in spark.read.parquet(table).collect())
    assert got == [(1, "ana", "2026-01-01"), (2, "cy", "2026-01-02"), (3, "bo", "2026-01-02"),
                   (4, None, "None"), (5, "dee", "2026-01-02")]
    assert changes.merge_by_key(spark, table, inc, "id", "day", str(tmp_path / "stage2")) is False
    assert spark.read.parquet(table).count() == 5


def test_merge_reading_only_the_increments_days(spark, tmp_path):
    import datetime as dt
    from toolcrib.schemas import LEDGER
    days = [dt.datetime(2026, 1, d, 9, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    base = spark.createDataFrame([(i, 1, "ana", "check_out", days[i % 3]) for i in range(1, 10)]
                                 + [(10, 1, "ana", "check_in", None)], LEDGER)
    table = str(tmp_path / "t")
    changes.write_partitioned(base.withColumn("day", F.to_date("ts")), table, "day", "id")
    inc = spark.createDataFrame([(3, 1, "bo", "check_out", days[0]), (11, 2, "cy", "check_in", days[0]),
                                 (12, 2, "cy", "check_in", None)], LEDGER).withColumn("day", F.to_date("ts"))
    assert changes.merge_by_key(spark, table, inc, "id", "day", str(tmp_path / "s"), keys_may_move=False)
    got = {r.id: r.user_name for r in spark.read.parquet(table).collect()}
    assert len(got) == 12 and got[3] == "bo" and got[11] == "cy" and got[12] == "cy" and got[4] == "ana"
    assert not changes.merge_by_key(spark, table, inc, "id", "day", str(tmp_path / "s2"), keys_may_move=False)


def test_a_merge_that_stopped_half_way_is_finished(spark, tmp_path, monkeypatch):
    table, staging = str(tmp_path / "t"), str(tmp_path / "s")
    rows = spark.createDataFrame([(i, i % 3, "old") for i in range(9)], "id long, day int, note string")
    changes.write_partitioned(rows, table, "day", "id")
    replace = changes._replace_partitions

    def stop(spark, table_path, stage, partition_col):
        # As if the machine stopped after a partition was taken away and before the new one stood in its place.
        rows.limit(0).write.mode("overwrite").partitionBy("day").parquet(f"{table_path}")
        rows.where("day = 2").write.mode("append").partitionBy("day").parquet(table_path)
        raise RuntimeError("stopped")

    increment = spark.createDataFrame([(i, i % 3, "new") for i in (0, 1, 9)], rows.schema)
    monkeypatch.setattr(changes, "_replace_partitions", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        changes.merge_by_key(spark, table, increment, "id", "day", staging)
    monkeypatch.setattr(changes, "_replace_partitions", replace)
    assert changes.merge_by_key(spark, table, increment, "id", "day", staging) is False
    got = {r.id: r.note for r in spark.read.parquet(table).collect()}
    assert got == {i: "new" if i in (0, 1, 9) else "old" for i in range(10)}


def test_a_merge_computes_its_increment_once(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([(i, i % 3, "old") for i in range(9)], "id long, day int, note string")
    changes.write_partitioned(rows, table, "day", "id")
    computed = spark.sparkContext.accumulator(0)

    def count(note):
        computed.add(1)
        return note

    increment = rows.where("id < 4").select("id", "day", F.udf(count)(F.lit("new")).alias("note"))
    assert changes.merge_by_key(spark, table, increment, "id", "day", str(tmp_path / "s"))
    assert computed.value == 4
    assert {r.id: r.note for r in spark.read.parquet(table).collect()} == {i: "new" if i < 4 else "old" for i in range(9)}
