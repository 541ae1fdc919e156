"""Catalog reads: availability, status labels, search, category routing and roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.categories import category_kind, category_position
from toolcrib.functions.text import fold_name, regex_search
from toolcrib.operators.custody import current_holders

CATALOG_COLUMNS = ["id", "name", "category", "quantity", "current_out"]


def clamped_available() -> Column:
    """Units free to lend: missing counts are 0 and the result is never negative."""
    return F.greatest(F.coalesce(F.col("quantity"), F.lit(0)) - F.coalesce(F.col("current_out"), F.lit(0)),
                      F.lit(0)).cast("int")


def available_clamped(items: DataFrame) -> DataFrame:
    """(id, available_qty) with the clamped definition."""
    return items.select("id", clamped_available().alias("available_qty"))


def item_status(items: DataFrame) -> DataFrame:
    """The stored status view: counts and signed availability (NULL if either count is)."""
    return items.select("id", "name", "quantity", "current_out",
                        (F.col("quantity") - F.col("current_out")).alias("available_qty"))


def items_in_category(items: DataFrame, category: str) -> DataFrame:
    """One category's items (exact match) with clamped availability, in page order."""
    return (items.where(F.col("category") == category)
                 .select(*CATALOG_COLUMNS, clamped_available().alias("available_qty"))
                 .orderBy(F.col("name").asc_nulls_last(), "id"))


def search_items(items: DataFrame, pattern: str) -> DataFrame:
    """(id, name) of items whose name matches ``pattern`` anywhere, ignoring case."""
    return items.where(regex_search("name", pattern)).select("id", "name")


def status_label(available: Column, holder: Column) -> Column:
    """'Available (n)', else 'Unavailable — held by <holder>', else 'Unavailable'."""
    return (F.when(available > 0, F.format_string("Available (%d)", available))
             .when(holder.isNotNull() & (holder != ""), F.concat(F.lit("Unavailable — held by "), holder))
             .otherwise(F.lit("Unavailable")))


def _board(items: DataFrame, holders: DataFrame) -> DataFrame:
    q = F.coalesce(F.col("quantity"), F.lit(0))
    out = F.coalesce(F.col("current_out"), F.lit(0))
    joined = items.join(holders, items.id == holders.tool_id, "left")
    return (joined.select("id", "name", q.alias("quantity"), out.alias("current_out"), "holder")
                  .withColumn("available", F.col("quantity") - F.col("current_out"))
                  .withColumn("status", status_label(F.col("available"), F.col("holder")))
                  .select("id", "name", "quantity", "current_out", "available", "holder", "status"))


def status_board(items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per item: counts, signed availability, current holder and the card's status label."""
    return _board(items.select("id", "name", "quantity", "current_out"), current_holders(ledger))


def category_status_page(items: DataFrame, ledger: DataFrame, category: str, pattern: str) -> DataFrame:
    """The browse page as one plan: category filter, name search, then the status board.

    The ledger is semi-joined to the page's items before the latest-row ranking, so
    the ranking only touches the history of items the page shows.
    """
    page = (items.select("id", "name", "category", "quantity", "current_out")
                 .where((F.col("category") == category) & regex_search("name", pattern))
                 .drop("category"))
    ids = page.select(F.col("id").alias("_pid"))
    hist = ledger.join(ids, ledger.tool_id == ids._pid, "left_semi")
    return _board(page, current_holders(hist)).orderBy(F.col("name").asc_nulls_last(), "id")


def route_by_category(items: DataFrame) -> DataFrame:
    """(id, category, position, kind): display position and stock/log routing."""
    return items.select("id", "category", category_position("category").alias("position"),
                        category_kind("category").alias("kind"))


def near_duplicate_names(items: DataFrame) -> DataFrame:
    """Items whose names collide once case and outer whitespace are ignored."""
    named = items.where(F.col("name").isNotNull()).select("id", "name", fold_name("name").alias("folded_name"))
    # Counting first keeps a name that very many items share out of a single task.
    shared = named.groupBy("folded_name").agg(F.min("id").alias("_lo"), F.max("id").alias("_hi")).where("_lo != _hi")
    return named.join(shared, "folded_name", "left_semi").select("folded_name", "id", "name")


def category_utilization(items: DataFrame) -> DataFrame:
    """Per category: items, units, units lent and the lent share (NULL when no units)."""
    agg = items.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0)).cast("long")).alias("units"),
        F.sum(F.coalesce(F.col("current_out"), F.lit(0)).cast("long")).alias("units_out"))
    return agg.withColumn("utilization", F.when(F.col("units") != 0,
                                                F.col("units_out").cast("double") / F.col("units")))


def photo_coverage(items: DataFrame) -> DataFrame:
    """Per category: items, items with both photos stored (non-empty) and that share."""
    has_pair = ((F.length("image_full") > 0) & (F.length("image_thumb") > 0))
    agg = items.groupBy("category").agg(F.count(F.lit(1)).alias("items"),
                                        F.count_if(F.coalesce(has_pair, F.lit(False))).alias("with_photos"))
    return agg.withColumn("share", F.col("with_photos").cast("double") / F.col("items"))


def low_stock_supplies(supplies: DataFrame) -> DataFrame:
    """Supplies at or below their reorder threshold (rows with a NULL side excluded)."""
    return (supplies.where(F.col("quantity") <= F.col("reorder_threshold"))
                    .select("id", "name", "quantity", "reorder_threshold"))


def supply_reorder_by_location(supplies: DataFrame, categories: DataFrame) -> DataFrame:
    """Low-stock supplies per (location, category name), for a reorder run.

    A supply is low when quantity <= reorder_threshold (rows with a NULL side are
    left out). Per location and category name (NULL when the reference is missing or
    orphaned): how many supplies are low and how many units bring each of them back
    to its threshold (threshold - quantity, at least 0).
    """
    low = supplies.where(F.col("quantity") <= F.col("reorder_threshold"))
    cats = categories.select(F.col("id").alias("_cid"), F.col("name").alias("category"))
    j = low.join(cats, low.category_id == cats._cid, "left")
    short = F.greatest(F.col("reorder_threshold") - F.col("quantity"), F.lit(0)).cast("long")
    return (j.groupBy("location", "category")
             .agg(F.count(F.lit(1)).alias("supplies"), F.sum(short).alias("units_short")))
