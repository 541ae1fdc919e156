"""Merging catalog items that were entered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import blank, fold_name
from toolcrib.operators.custody import current_holders


def merged_groups(tools: DataFrame) -> DataFrame:
    """One row per name that several items share once case and outer whitespace are ignored.

    The smallest ``id`` survives and keeps its name. The entry with the greatest id, the latest
    submission of the form, sets category and quantity. Counters are added up. ``removed``
    counts the other items. Blank names never merge.
    """
    entries = tools.where(~blank("name"))
    groups = entries.groupBy(fold_name("name").alias("_fold")).agg(
        F.min_by(F.struct("id", "name"), "id").alias("_first"),
        F.max_by(F.struct("category", "quantity"), "id").alias("_last"),
        F.sum(F.coalesce("current_out", F.lit(0))).alias("_out"), F.count(F.lit(1)).alias("_n"))
    return groups.where("_n > 1").select(
        "_fold", "_first.id", "_first.name", "_last.category", "_last.quantity",
        F.col("_out").cast("int").alias("current_out"), (F.col("_n") - 1).alias("removed"))


def surviving_ids(tools: DataFrame, groups: DataFrame) -> DataFrame:
    """(removed_id, surviving_id) of every item that goes."""
    survivors = groups.select("_fold", F.col("id").alias("surviving_id"))
    entries = tools.where(~blank("name")).select(F.col("id").alias("removed_id"), fold_name("name").alias("_fold"))
    return entries.join(survivors, "_fold").where("removed_id <> surviving_id").select("removed_id", "surviving_id")


def merge_items(tools: DataFrame, groups: DataFrame, removed: DataFrame) -> DataFrame:
    """The catalog without the removed items; survivors take their group's values."""
    merged = ["category", "quantity", "current_out"]
    values = groups.select(F.col("id").alias("_survivor"), F.struct(*merged).alias("_merged"))
    kept = tools.join(removed, F.col("id") == F.col("removed_id"), "left_anti")
    hit = F.col("_survivor").isNotNull()
    return kept.join(values, F.col("id") == F.col("_survivor"), "left").select(
        *[F.when(hit, F.col(f"_merged.{c}")).otherwise(F.col(c)).alias(c) if c in merged else F.col(c)
          for c in tools.columns])


def move_references(rows: DataFrame, removed: DataFrame, column: str = "tool_id") -> DataFrame:
    """``rows`` with references to removed items pointed at the survivors; fits every table with item ids."""
    moved = rows.join(removed, F.col(column) == F.col("removed_id"), "left")
    return moved.select(*[F.coalesce("surviving_id", column).alias(c) if c == column else F.col(c) for c in rows.columns])


def merge_report(groups: DataFrame, ledger: DataFrame) -> DataFrame:
    """The survivors with their ledger rows and holder, from the ledger whose references were moved."""
    own = ledger.join(groups.select(F.col("id").alias("tool_id")), "tool_id", "left_semi")
    rows = own.groupBy("tool_id").agg(F.count(F.lit(1)).alias("_rows"))
    history = rows.join(current_holders(own), "tool_id").withColumnRenamed("tool_id", "_item")
    return groups.join(history, F.col("id") == F.col("_item"), "left").select(
        "id", "name", "category", "quantity", "current_out", "removed",
        F.coalesce("_rows", F.lit(0)).alias("ledger_rows"), "holder")
