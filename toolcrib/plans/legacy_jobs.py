"""Legacy CSV import jobs: items, ledger, roster, notes, and the whole-export run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.operators import changes
from toolcrib.session import run_dir
from toolcrib.sources import legacy
from toolcrib.sources.tables import Tables, write_snapshot


def import_legacy_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One catalog row per item name from every old item export; write items and rejects."""
    items, rejects = legacy.legacy_items(Tables(spark, base_dir)("legacy_lines"))
    out = run_dir(spark, "legacy-items")
    write_snapshot(items, f"{out}/items")
    write_snapshot(rejects, f"{out}/rejects")
    return spark.read.parquet(f"{out}/items")


def import_legacy_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows from every old ledger export; write rejects and rows with new ids."""
    t = Tables(spark, base_dir)
    rows, rejects = legacy.legacy_ledger(t("legacy_lines"), t("tools", ["id", "name"]))
    out = run_dir(spark, "legacy-ledger")
    write_snapshot(rows, f"{out}/rows")
    write_snapshot(rejects, f"{out}/rejects")
    kept = spark.read.parquet(f"{out}/rows")
    start = changes.max_id((t("ledger", ["id"]), "id"))
    with_ids = changes.assign_ids(kept, start, ["ts", "source", "line_no"], name="id")
    write_snapshot(with_ids.select("id", "tool_id", "user_name", "action", "ts"), f"{out}/ledger_increment")
    return kept


def import_legacy_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """One roster row per name with pin and active flag."""
    return legacy.legacy_roster(Tables(spark, base_dir)("legacy_lines"))


def import_legacy_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Note rows from the old note files, log chosen by file or category."""
    return legacy.legacy_notes(Tables(spark, base_dir)("legacy_lines"))


def import_legacy_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import every export into items, ledger, roster and notes; report per file.

    Report columns: source, kind, lines (data lines), kept, rejected. Item files
    count a line as kept when it carries a name (several lines may fold into one
    item); ledger files when the line became a ledger row; roster and note files
    when the line had a name or entry.
    """
    t = Tables(spark, base_dir)
    lines = t("legacy_lines")
    out = run_dir(spark, "legacy-exports")
    items, item_rejects = legacy.legacy_items(lines)
    ledger, ledger_rejects = legacy.legacy_ledger(lines, t("tools", ["id", "name"]))
    notes = legacy.legacy_notes(lines)
    roster = legacy.legacy_roster(lines)
    write_snapshot(items, f"{out}/items")
    write_snapshot(ledger, f"{out}/ledger")
    write_snapshot(notes, f"{out}/notes")
    write_snapshot(roster, f"{out}/roster")

    layouts = {**legacy.ITEM_FILES, **legacy.LEDGER_FILES, **legacy.ROSTER_FILES, **legacy.NOTE_FILES}
    body = legacy.data_lines(lines, layouts)
    roster_kept = body.where(F.col("kind").isin("users", "roster") & (legacy.field(0) != "")).select("source", "line_no")
    texts_kept = spark.read.parquet(f"{out}/notes").select("source", "line_no").unionByName(roster_kept)
    in_roster = F.col("kind").isin(*legacy.ROSTER_FILES.values())
    text_rejects = (body.where(in_roster | F.col("kind").isin(*legacy.NOTE_FILES.values()))
                        .join(texts_kept, ["source", "line_no"], "left_anti")
                        .select("source", "line_no", F.when(in_roster, "no_name").otherwise("no_entry").alias("reason")))
    write_snapshot(item_rejects.unionByName(ledger_rejects).unionByName(text_rejects), f"{out}/rejects")
    kept = (spark.read.parquet(f"{out}/ledger").select("source", "line_no").unionByName(texts_kept)
            .unionByName(body.where(F.col("kind").isin(*legacy.ITEM_FILES.values())).select("source", "line_no")
                             .join(spark.read.parquet(f"{out}/rejects"), ["source", "line_no"], "left_anti")))
    per_file = lines.groupBy("source").agg(F.count_if(F.col("line_no") > 1).alias("lines"))
    per_file = per_file.withColumn("kind", legacy.file_kind(F.col("source"), layouts))
    kept_n = kept.groupBy("source").agg(F.count(F.lit(1)).alias("kept"))
    return (per_file.join(kept_n, "source", "left")
                    .select("source", "kind", "lines", F.coalesce(F.col("kept"), F.lit(0)).alias("kept"))
                    .withColumn("rejected", F.col("lines") - F.col("kept")))
