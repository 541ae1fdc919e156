"""The move to the second schema as one job: four new tables, and what could not move."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.operators import migration
from toolcrib.operators.changes import seed_table
from toolcrib.plans.lending_jobs import LEDGER_COLS
from toolcrib.schemas import ITEM_COLS
from toolcrib.session import run_dir, saved
from toolcrib.sources.tables import Tables, write_snapshot


def run_migration(spark: SparkSession, base_dir: str, out_dir: str, now: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Write the new tables and ``rejected_<table>`` under ``out_dir``; returns all as they were written.

    References are resolved against the tables on disk. ``created_at`` is ``now``, by default
    the time of the move.
    """
    t = Tables(spark, base_dir)
    done: dict[str, DataFrame] = {}

    def write(name: str, rows: DataFrame) -> None:
        # UUIDs as text hardly repeat; only a compression that also packs single characters makes them smaller.
        path = write_snapshot(rows, f"{out_dir}/{name}", compression="zstd")
        done[name] = spark.read.schema(rows.schema).parquet(path)

    tools, users, categories = t("tools", ITEM_COLS), t("users"), t("categories")
    missing = tools.select(F.col("category").alias("name"))
    write("categories", categories.unionByName(seed_table(categories, missing, "name").select("id", "name")))
    write("tools", migration.migrated_items(tools, done["categories"], now))
    write("users", migration.migrated_users(users, now))
    judged = saved(migration.judged_transactions(t("ledger", LEDGER_COLS), done["tools"]), "judged-ledger")
    write("transactions", migration.migrated_transactions(judged, done["users"]))
    for name, rows in (("tools", tools), ("users", users)):
        write(f"rejected_{name}", rows.where("name IS NULL").withColumn("reason", F.lit("missing_name")))
    write("rejected_transactions", judged.where("reason IS NOT NULL").select(*LEDGER_COLS, "reason"))
    return done


def migrate_to_extended_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move catalog, roster and ledger; returns the moved ledger, read back through its references."""
    done = run_migration(spark, base_dir, run_dir(spark, "migrate"))
    return migration.transaction_lines(done["transactions"], done["tools"], done["categories"], done["users"])


MIGRATE_TO_EXTENDED_SCHEMA_SQL = """
SELECT l.id AS ledger_id, t.name AS tool_name, t.category AS category_name, u.name AS full_name, l.user_name, l.action, l.ts
FROM ledger l LEFT JOIN tools t ON t.id = l.tool_id AND t.name IS NOT NULL
LEFT JOIN (SELECT DISTINCT name FROM users) u ON u.name = l.user_name
WHERE l.action IN ('check_out', 'check_in') AND (l.tool_id IS NULL OR t.id IS NOT NULL)"""
