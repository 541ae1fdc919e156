"""Archiving the ledger: old rows move away, and opening balances stand in for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.operators.custody import holder_of, latest_event, replay_order
from toolcrib.operators.lending import step_of
from toolcrib.operators.sequence import counter_effects


def is_archived(cutoff: dt.datetime) -> Column:
    """Rows stamped before ``cutoff``. Rows without a time stay, as they count as the latest."""
    return F.coalesce(F.col("ts") < F.lit(cutoff), F.lit(False))


def _replayed(ledger: DataFrame) -> DataFrame:
    """Per item, what its rows do to the counter, and the latest row's holder."""
    steps = ledger.where("tool_id IS NOT NULL").select("id", "tool_id", "ts", step_of().alias("_d"))
    holders = latest_event(ledger).select("tool_id", holder_of().alias("_holder"))
    return counter_effects(steps, "tool_id", replay_order(), "_d").join(holders, "tool_id")


def opening_balances(ledger: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """(tool_id, archived_rows, kept_rows, opening_out, opening_holder) for every item of the ledger.

    ``opening_out`` and ``opening_holder`` are the item's counter and holder after its archived
    rows. An item without archived rows opens with zero and nobody.
    """
    rows = ledger.where("tool_id IS NOT NULL").groupBy("tool_id").agg(
        F.count_if(is_archived(cutoff)).alias("archived_rows"), F.count_if(~is_archived(cutoff)).alias("kept_rows"))
    out = F.greatest(F.col("shift"), F.col("least"), F.lit(0))
    return rows.join(_replayed(ledger.where(is_archived(cutoff))), "tool_id", "left").select(
        "tool_id", "archived_rows", "kept_rows", out.cast("long").alias("opening_out"),
        F.col("_holder").alias("opening_holder"))


def custody_from_balances(balances: DataFrame, kept: DataFrame) -> DataFrame:
    """(tool_id, out, holder): each item's counter and holder now, from balances and the shorter ledger.

    Equals a replay of the whole history. Items that are new since the balances were written
    start from zero.
    """
    now = _replayed(kept).withColumn("_moved", F.lit(True))
    opening = F.coalesce("opening_out", F.lit(0))
    out = F.greatest(opening + F.coalesce("shift", F.lit(0)), F.col("least"))
    holder = F.when(F.col("_moved"), F.col("_holder")).otherwise(F.col("opening_holder"))
    return balances.join(now, "tool_id", "full").select("tool_id", out.alias("out"), holder.alias("holder"))
