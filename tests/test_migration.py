"""The second schema's tables: lines against SQL, resolved references, declared rules, rejects."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import check_against_sql
from tests.test_plans import plan_text
from toolcrib.operators.integrity import key_violations, orphans, row_violations
from toolcrib.operators.migration import new_key, transaction_lines
from toolcrib.plans import migration_jobs
from toolcrib.schemas import EXTENDED_SPECS


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_lines_match_sql(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    check_against_sql(migration_jobs.migrate_to_extended_schema(spark, base_dir), base_dir,
                      migration_jobs.MIGRATE_TO_EXTENDED_SCHEMA_SQL,
                      columns=["ledger_id", "tool_name", "category_name", "full_name", "user_name", "action", "ts"])


def test_tables_keep_the_schema_and_lose_no_row(spark, odd, tmp_path):
    now = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    done = migration_jobs.run_migration(spark, odd, str(tmp_path), now)
    for name, spec in EXTENDED_SPECS.items():
        table = done[name].select(*spec.schema.fieldNames())
        assert table.schema == spec.schema
        assert row_violations(table, spec).isEmpty() and key_violations(table, spec).isEmpty()
        assert all(orphans(table, done[fk.parent], fk.column).isEmpty() for fk in spec.foreign_keys)
    for old, new in (("tools", "tools"), ("users", "users"), ("ledger", "transactions")):
        rejected = done[f"rejected_{new}"]
        assert not rejected.where("reason IS NULL").count()
        assert spark.read.parquet(f"{odd}/{old}.parquet").count() == done[new].count() + rejected.count()
    user = done["users"].first()
    assert (user.role, user.email, user.created_at) == ("user", None, now.replace(tzinfo=None))


def test_keys_are_uuids(spark):
    keys = [r[0] for r in spark.range(300).select(new_key("tools", F.col("id"))).collect()]
    assert len(set(keys)) == 300
    assert all(str(uuid.UUID(k)) == k and uuid.UUID(k).version == 3 and uuid.UUID(k).variant == uuid.RFC_4122 for k in keys)


def test_long_keys_stay_out_of_exchanges(spark, sf001, tmp_path):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    done = migration_jobs.run_migration(spark, sf001, str(tmp_path))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(transaction_lines(done["transactions"], done["tools"], done["categories"], done["users"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = [node for node in plan.split("\n\n") if "Exchange" in node.split("\n")[0]]
    assert moved and not any("tool_id" in node or "user_id" in node for node in moved)
