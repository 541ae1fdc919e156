"""Moving the shop's tables into the second schema: UUID keys, and references instead of names.

A row's new key is computed from its old one, so a reference needs no lookup to get its value,
and a task that runs again writes the same keys. Every table keeps ``old_id`` beside its declared
columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.operators.changes import apply_defaults
from toolcrib.operators.lending import valid_action
from toolcrib.schemas import EXTENDED_SPECS


def new_key(table: str, old_id: Column) -> Column:
    """The name-based UUID (version 3) of a row; NULL without an old key."""
    digest = F.md5(F.concat(F.lit(f"toolcrib/{table}/"), old_id.cast("string")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(F.substring(digest, 1, 8), F.lit("-"), F.substring(digest, 9, 4), F.lit("-3"),
                    F.substring(digest, 14, 3), F.lit("-"), variant, F.substring(digest, 18, 3), F.lit("-"),
                    F.substring(digest, 21, 12))


def migrated_items(tools: DataFrame, categories: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Named items with a reference to their category; missing counts become 0."""
    known = categories.groupBy(F.col("name").alias("_category")).agg(F.min("id").alias("category_id"))
    rows = tools.where("name IS NOT NULL").join(known, F.col("category") == F.col("_category"), "left").select(
        F.col("id").alias("old_id"), new_key("tools", F.col("id")).alias("id"), "name", "category_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("quantity", "current_out")])
    return apply_defaults(rows, EXTENDED_SPECS["tools"], now)


def migrated_users(users: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The roster's named users."""
    rows = users.where("name IS NOT NULL").select(
        F.col("id").alias("old_id"), new_key("users", F.col("id")).alias("id"), F.col("name").alias("full_name"))
    return apply_defaults(rows, EXTENDED_SPECS["users"], now)


def judged_transactions(ledger: DataFrame, items: DataFrame) -> DataFrame:
    """Ledger rows with the ``reason`` why they can't move, else NULL."""
    keys = items.select(F.col("old_id").alias("_item"))
    reason = (F.when(~valid_action(), "invalid_action")
              .when(F.col("tool_id").isNotNull() & F.col("_item").isNull(), "unknown_item"))
    return ledger.join(keys, F.col("tool_id") == F.col("_item"), "left").select(*ledger.columns, reason.alias("reason"))


def migrated_transactions(judged: DataFrame, users: DataFrame) -> DataFrame:
    """The ledger rows that can move, with references to their item and to the user of that exact name.

    Old keys are carried through the join; the long new ones are computed after it.
    """
    names = users.groupBy(F.col("full_name").alias("_name")).agg(F.min("old_id").alias("_user"))
    rows = judged.where("reason IS NULL").join(names, F.col("user_name") == F.col("_name"), "left").select(
        F.col("id").alias("old_id"), new_key("transactions", F.col("id")).alias("id"),
        new_key("tools", F.col("tool_id")).alias("tool_id"), new_key("users", F.col("_user")).alias("user_id"),
        "user_name", "action", "ts")
    return apply_defaults(rows, EXTENDED_SPECS["transactions"])


def _key_bytes(key: str) -> Column:
    """The 16 bytes that a UUID's text stands for: less than half to move in a join."""
    return F.unhex(F.translate(key, "-", ""))


def transaction_lines(transactions: DataFrame, items: DataFrame, categories: DataFrame, users: DataFrame) -> DataFrame:
    """The migrated ledger as readable lines, with every name read through its reference."""
    named = items.join(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")),
                       "category_id", "left").select(_key_bytes("id").alias("_tool"), F.col("name").alias("tool_name"),
                                                     "category_name")
    people = users.select(_key_bytes("id").alias("_user"), "full_name")
    lines = transactions.select("old_id", _key_bytes("tool_id").alias("_tool"), _key_bytes("user_id").alias("_user"),
                                "user_name", "action", "ts")
    return lines.join(people, "_user", "left").join(named, "_tool", "left").select(
        F.col("old_id").alias("ledger_id"), "tool_name", "category_name", "full_name", "user_name", "action", "ts")
