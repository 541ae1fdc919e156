"""Integrity jobs: rule, key and reference checks, cascades, and the nightly audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.operators import changes, integrity
from toolcrib.schemas import SPECS
from toolcrib.session import run_dir
from toolcrib.sources.tables import Tables, write_snapshot

RULE_TABLES = ["tools", "ledger", "supplies"]
KEY_TABLES = ["tools", "users", "ledger", "notes", "requests", "supplies", "categories"]
#: Reference checks: (check name, child table, fk column, parent table, parent key).
ORPHAN_CHECKS = [("orphan_tool_id", "ledger", "tool_id", "tools", "id"),
                 ("orphan_category_id", "supplies", "category_id", "categories", "id")]


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rule_rows(t: Tables) -> DataFrame:
    return _union([integrity.row_violations(t(n), SPECS[n]) for n in RULE_TABLES])


def _key_rows(t: Tables) -> DataFrame:
    frames = []
    for n in KEY_TABLES:
        spec = SPECS[n]
        cols = [c for c in [spec.primary_key, *spec.unique] if c]
        frames.append(integrity.key_violations(t(n, cols), spec))
    return _union(frames)


def row_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (row, broken rule) over the catalog, the ledger and the supplies."""
    return _rule_rows(Tables(spark, base_dir))


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated primary/unique key values and NULL primary keys across the tables."""
    return _key_rows(Tables(spark, base_dir))


def orphan_ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows whose item id names no catalog item."""
    t = Tables(spark, base_dir)
    return integrity.orphans(t("ledger", ["id", "tool_id"]), t("tools", ["id"]), "tool_id").select("id", "tool_id")


def orphan_supply_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplies whose category reference names no category."""
    t = Tables(spark, base_dir)
    return integrity.orphans(t("supplies", ["id", "category_id"]), t("categories", ["id"]),
                             "category_id").select("id", "category_id")


def cascade_tool_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows removed when the requested items are deleted with a cascading key."""
    t = Tables(spark, base_dir)
    removed, kept = changes.cascade_delete(t("ledger"), t("tool_deletes", ["tool_id"]), "tool_id")
    out = run_dir(spark, "cascade-deletes")
    write_snapshot(kept, f"{out}/ledger")
    write_snapshot(removed.select("id", "tool_id"), f"{out}/removed")
    return spark.read.parquet(f"{out}/removed")


def run_integrity_audit(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the offending rows per check, then a summary derived from what was written."""
    t = Tables(spark, base_dir)
    rules = _rule_rows(t).withColumnRenamed("rule", "check")
    orphan_frames = [integrity.orphans(t(child), t(parent, [pk]), fk)
                     .select(F.lit(check).alias("check"), F.lit(child).alias("table_name"),
                             F.col(SPECS[child].primary_key).cast("string").alias("row_key"))
                     for check, child, fk, parent, pk in ORPHAN_CHECKS]
    # Clean tables leave no files to read a schema from, so it is given.
    rows, keys = rules.unionByName(_union(orphan_frames)), _key_rows(t)
    write_snapshot(rows, f"{out_dir}/offending_rows", partition_by=["table_name", "check"])
    write_snapshot(keys, f"{out_dir}/offending_keys", partition_by=["table_name", "column_name"])
    offending = spark.read.schema(rows.schema).parquet(f"{out_dir}/offending_rows")
    keys = spark.read.schema(keys.schema).parquet(f"{out_dir}/offending_keys")
    is_orphan = F.col("check").startswith("orphan_")
    summary = integrity.audit_summary(offending.where(~is_orphan), keys, offending.where(is_orphan))
    write_snapshot(summary.coalesce(1), f"{out_dir}/summary")
    return f"{out_dir}/summary"


def integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly data-quality run: one summary line per failing check."""
    path = run_integrity_audit(spark, base_dir, run_dir(spark, "integrity-audit"))
    return spark.read.parquet(path).select("check", "table_name", "violations")


# ------------------------------------------------------------------ oracle SQL

def _rules_sql() -> str:
    parts = []
    for n in RULE_TABLES:
        first = SPECS[n].schema.fields[0].name
        for r in SPECS[n].rules:
            parts.append(f"SELECT '{n}' AS table_name, CAST({first} AS VARCHAR) AS row_key, '{r.name}' AS rule "
                         f"FROM {n} WHERE NOT coalesce({r.condition}, true)")
    return "\nUNION ALL\n".join(parts)


def _keys_sql() -> str:
    parts = []
    for n in KEY_TABLES:
        spec = SPECS[n]
        for col in [spec.primary_key, *spec.unique]:
            if not col:
                continue
            null_part = " OR (" + col + " IS NULL)" if col == spec.primary_key else ""
            parts.append(f"SELECT '{n}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, "
                         f"count(*) AS rows FROM {n} GROUP BY {col} "
                         f"HAVING ({col} IS NOT NULL AND count(*) > 1){null_part}")
    return "\nUNION ALL\n".join(parts)


ROW_RULE_VIOLATIONS_SQL = _rules_sql()
KEY_VIOLATIONS_SQL = _keys_sql()

ORPHAN_LEDGER_ROWS_SQL = """
SELECT id, tool_id FROM ledger WHERE tool_id IS NOT NULL AND tool_id NOT IN (SELECT id FROM tools WHERE id IS NOT NULL)"""

ORPHAN_SUPPLY_CATEGORIES_SQL = """
SELECT id, category_id FROM supplies
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)"""

CASCADE_TOOL_DELETES_SQL = """
SELECT id, tool_id FROM ledger WHERE tool_id IN (SELECT tool_id FROM tool_deletes)"""

INTEGRITY_AUDIT_SQL = f"""
SELECT rule AS "check", table_name, count(*) AS violations FROM ({ROW_RULE_VIOLATIONS_SQL}) GROUP BY ALL
UNION ALL
SELECT CASE WHEN value IS NULL THEN 'null_' ELSE 'duplicate_' END || column_name, table_name, sum(rows)
FROM ({KEY_VIOLATIONS_SQL}) GROUP BY ALL
UNION ALL
SELECT 'orphan_tool_id', 'ledger', count(*) FROM ({ORPHAN_LEDGER_ROWS_SQL}) HAVING count(*) > 0
UNION ALL
SELECT 'orphan_category_id', 'supplies', count(*) FROM ({ORPHAN_SUPPLY_CATEGORIES_SQL}) HAVING count(*) > 0"""
