"""Catalog change jobs: name upserts, id edits, deletions, the nightly batch, and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.functions.text import WHITESPACE_SQL
from toolcrib.operators import changes, merging
from toolcrib.operators.filing import suggest_categories
from toolcrib.schemas import ITEM_COLS, PHOTO_COLS, TOOLS
from toolcrib.session import run_dir
from toolcrib.sources.tables import Tables, table_path, write_catalog, write_snapshot

LEDGER_COLS = ["id", "tool_id", "user_name", "action", "ts"]
_STRIP = f"({WHITESPACE_SQL})"


def upsert_tools_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply catalog form submissions keyed by name; write the new catalog."""
    t = Tables(spark, base_dir)
    tools = t("tools", ITEM_COLS)
    result, new_tools = changes.upsert_items(tools, t("tool_upserts"), changes.max_id((tools, "id")))
    out = run_dir(spark, "upsert-tools")
    write_snapshot(result, f"{out}/result")
    write_catalog(new_tools, t("tools"), out)
    return spark.read.parquet(f"{out}/result")


def edit_tools_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply item edits by id; write the new catalog and the name-clash rejects."""
    t = Tables(spark, base_dir)
    result, new_tools = changes.edit_items(t("tools", ITEM_COLS), t("tool_edits"))
    out = run_dir(spark, "edit-tools")
    write_snapshot(result, f"{out}/result")
    done = spark.read.parquet(f"{out}/result")
    write_snapshot(done.where(F.col("outcome") == "name_clash"), f"{out}/rejects")
    write_catalog(new_tools, t("tools"), out)
    return done.select("seq", "tool_id", "outcome")


def delete_tools(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove items (and, where asked, their history); write new catalog and ledger."""
    t = Tables(spark, base_dir)
    report, new_tools, new_ledger = changes.delete_items(t("tools", ITEM_COLS), t("ledger"), t("tool_deletes"))
    out = run_dir(spark, "delete-tools")
    write_snapshot(report, f"{out}/report")
    write_catalog(new_tools, t("tools"), out)
    write_snapshot(new_ledger, f"{out}/ledger")
    return spark.read.parquet(f"{out}/report")


def run_catalog_changes(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The nightly batch: upserts, then edits, then deletions, each on the previous result.

    New items get ids above every id the batch mentions (catalog, edits and deletes),
    so a later edit or delete in the same batch can never hit a freshly made item by
    accident. Inputs are never overwritten; each output is a new path. The steps work on
    the items alone; photos join them once, in the final catalog.
    """
    t = Tables(spark, base_dir)
    tools, edits, deletes = t("tools", ITEM_COLS), t("tool_edits"), t("tool_deletes")
    floor = changes.max_id((tools, "id"), (edits, "tool_id"), (deletes, "tool_id"))
    _, after_upserts = changes.upsert_items(tools, t("tool_upserts"), floor)
    paths = {k: f"{out_dir}/{k}" for k in ("after_upserts", "edit_outcomes", "edit_rejects", "tools", "ledger")}
    write_snapshot(after_upserts, paths["after_upserts"])
    stage1 = spark.read.schema(after_upserts.schema).parquet(paths["after_upserts"])
    edit_result, after_edits = changes.edit_items(stage1, edits)
    write_snapshot(edit_result, paths["edit_outcomes"])
    write_snapshot(spark.read.parquet(paths["edit_outcomes"]).where(F.col("outcome") == "name_clash"),
                   paths["edit_rejects"])
    _, final_tools, final_ledger = changes.delete_items(after_edits, t("ledger"), deletes)
    write_snapshot(changes.with_photos(final_tools, t("tools", ["id", *PHOTO_COLS])), paths["tools"])
    write_snapshot(final_ledger, paths["ledger"])
    return paths


def apply_catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly catalog batch; returns the final catalog (without photo bytes)."""
    paths = run_catalog_changes(spark, base_dir, run_dir(spark, "catalog-changes"))
    return spark.read.schema(TOOLS).parquet(paths["tools"]).select(*ITEM_COLS)


def load_catalog_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the catalog with its declared schema, quarantine negative quantities, write the rest.

    Returns the quarantined rows (id, quantity, reason).
    """
    raw = spark.read.parquet(table_path(base_dir, "tools"))
    shaped = changes.evolve_schema(raw, TOOLS).select(*[F.col(f.name).cast(f.dataType) for f in TOOLS.fields])
    bad = F.coalesce(F.col("quantity") < 0, F.lit(False))
    out = run_dir(spark, "load-catalog")
    write_snapshot(shaped.where(~bad), f"{out}/tools")
    write_snapshot(shaped.where(bad).select("id", "quantity", F.lit("negative_quantity").alias("reason")),
                   f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def run_merge(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Merge items entered more than once; write catalog, ledger, the map of ids and a report."""
    t = Tables(spark, base_dir)
    paths = {name: f"{out_dir}/{name}" for name in ("groups", "surviving_ids", "tools", "ledger", "report")}

    def written(name: str, rows: DataFrame) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(write_snapshot(rows, paths[name]))

    tools = t("tools", ITEM_COLS)
    groups = written("groups", merging.merged_groups(tools))
    removed = written("surviving_ids", merging.surviving_ids(tools, groups))
    write_catalog(merging.merge_items(tools, groups, removed), t("tools"), out_dir)
    ledger = written("ledger", merging.move_references(t("ledger", LEDGER_COLS), removed))
    written("report", merging.merge_report(groups, ledger))
    return paths


def merge_duplicate_tools(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge items whose names differ only in case or outer whitespace; returns the survivors."""
    return spark.read.parquet(run_merge(spark, base_dir, run_dir(spark, "merge-tools"))["report"])


def suggest_item_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """A category for every item, learned from the names of the others."""
    return suggest_categories(Tables(spark, base_dir)("tools", ["id", "name", "category"]))


# ------------------------------------------------------------------ oracle SQL

_WINNERS_SQL = f"""
SELECT * FROM (SELECT seq, trim(name, {_STRIP}) AS k, category, quantity FROM tool_upserts)
WHERE length(k) > 0 QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1"""

UPSERT_TOOLS_BY_NAME_SQL = f"""
WITH w AS ({_WINNERS_SQL}),
t AS (SELECT name, min(id) AS id, arg_min(current_out, id) AS current_out FROM tools
      WHERE name IS NOT NULL GROUP BY name),
m AS (SELECT coalesce(max(id), 0) AS mx FROM tools)
SELECT w.k AS name, t.id, w.category, w.quantity, t.current_out, false AS is_new
FROM w JOIN t ON t.name = w.k
UNION ALL
SELECT w.k, m.mx + row_number() OVER (ORDER BY w.seq), w.category, w.quantity, 0, true
FROM w, m WHERE w.k NOT IN (SELECT name FROM t)"""

_EDITS_SQL = """
WITH e AS (SELECT seq, tool_id, trim(name, {strip}) AS nn, category, quantity,
                  tool_id IN (SELECT id FROM {items}) AS known FROM tool_edits),
c AS (SELECT e.*, (EXISTS (SELECT 1 FROM {items} t WHERE t.name = e.nn AND t.id <> e.tool_id)
                   OR EXISTS (SELECT 1 FROM e e2 WHERE e2.known AND e2.nn = e.nn AND e2.tool_id <> e.tool_id
                              AND e2.seq < e.seq)) AS clash FROM e)
SELECT seq, tool_id, nn, category, quantity,
       CASE WHEN NOT known THEN 'unknown_item' WHEN clash THEN 'name_clash'
            WHEN seq = max(CASE WHEN known AND NOT clash THEN seq END) OVER (PARTITION BY tool_id) THEN 'applied'
            ELSE 'superseded' END AS outcome
FROM c"""

EDIT_TOOLS_BY_ID_SQL = ("SELECT seq, tool_id, outcome FROM ("
                        + _EDITS_SQL.format(strip=_STRIP, items="tools") + ")")

DELETE_TOOLS_SQL = """
WITH d AS (SELECT tool_id, bool_or(delete_history) AS h FROM tool_deletes GROUP BY tool_id)
SELECT d.tool_id, d.tool_id IN (SELECT id FROM tools) AS existed, d.h AS history_deleted,
       CASE WHEN d.h THEN (SELECT count(*) FROM ledger l WHERE l.tool_id = d.tool_id) ELSE 0 END
         AS ledger_rows_removed
FROM d"""

APPLY_CATALOG_CHANGES_SQL = f"""
WITH w AS ({_WINNERS_SQL}),
m AS (SELECT greatest(coalesce((SELECT max(id) FROM tools), 0), coalesce((SELECT max(tool_id) FROM tool_edits), 0),
                      coalesce((SELECT max(tool_id) FROM tool_deletes), 0)) AS mx),
t1 AS (SELECT t.id, t.name, CASE WHEN w.k IS NULL THEN t.category ELSE w.category END AS category,
              CASE WHEN w.k IS NULL THEN t.quantity ELSE w.quantity END AS quantity, t.current_out
       FROM tools t LEFT JOIN w ON w.k = t.name
       UNION ALL
       SELECT m.mx + row_number() OVER (ORDER BY w.seq), w.k, w.category, w.quantity, 0
       FROM w, m WHERE w.k NOT IN (SELECT name FROM tools WHERE name IS NOT NULL)),
ed AS ({_EDITS_SQL.format(strip=_STRIP, items="t1")}),
a AS (SELECT * FROM ed WHERE outcome = 'applied'),
t2 AS (SELECT t1.id, CASE WHEN a.tool_id IS NULL THEN t1.name ELSE a.nn END AS name,
              CASE WHEN a.tool_id IS NULL THEN t1.category ELSE a.category END AS category,
              CASE WHEN a.tool_id IS NULL THEN t1.quantity ELSE a.quantity END AS quantity, t1.current_out
       FROM t1 LEFT JOIN a ON a.tool_id = t1.id)
SELECT id, name, category, quantity, current_out FROM t2
WHERE id NOT IN (SELECT tool_id FROM tool_deletes)"""

LOAD_CATALOG_SNAPSHOT_SQL = """
SELECT id, quantity, 'negative_quantity' AS reason FROM tools WHERE quantity < 0"""


MERGE_DUPLICATE_TOOLS_SQL = f"""
WITH f AS (SELECT *, lower(trim(name, {_STRIP})) AS k FROM tools WHERE length(trim(name, {_STRIP})) > 0),
g AS (SELECT k, min(id) AS id, arg_min(name, id) AS name, max(id) AS last_id, sum(coalesce(current_out, 0)) AS units,
             count(*) - 1 AS removed FROM f GROUP BY k HAVING count(*) > 1),
l AS (SELECT g.id AS survivor, l.* FROM ledger l JOIN f ON f.id = l.tool_id JOIN g ON g.k = f.k),
h AS (SELECT survivor, count(*) OVER (PARTITION BY survivor) AS n, CASE WHEN action = 'check_out' THEN user_name END AS holder
      FROM l QUALIFY row_number() OVER (PARTITION BY survivor ORDER BY ts DESC NULLS FIRST, id DESC) = 1)
SELECT g.id, g.name, t.category, t.quantity, CAST(g.units AS INTEGER) AS current_out, g.removed,
       coalesce(h.n, 0) AS ledger_rows, h.holder
FROM g JOIN tools t ON t.id = g.last_id LEFT JOIN h ON h.survivor = g.id"""
