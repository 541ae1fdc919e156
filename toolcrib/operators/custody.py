"""Custody: who holds what, derived from each item's ledger history.

An item's holder is decided by its latest ledger row alone (greatest ``ts``, a NULL
``ts`` counting as the latest, then greatest ``id``): if that row is a check-out, its
borrower holds the item; otherwise nobody does, even if earlier units are still out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from toolcrib.operators.sequence import neighbour_rows
from toolcrib.session import ensure_checkpoint_dir

CHECK_OUT, CHECK_IN = "check_out", "check_in"
GUEST = "Guest"



def latest_first() -> list[Column]:
    """Latest-first ordering of an item's ledger rows: ts desc with NULL first, then id desc."""
    return [F.col("ts").desc_nulls_first(), F.col("id").desc()]


def replay_order() -> list[Column]:
    """Replay ordering: ts ascending with NULL ts last, then id."""
    return [F.col("ts").asc_nulls_last(), F.col("id").asc()]


def holder_of(action: Column | str = "action", user: Column | str = "user_name") -> Column:
    a = F.col(action) if isinstance(action, str) else action
    u = F.col(user) if isinstance(user, str) else user
    return F.when(a == CHECK_OUT, u)


def latest_event(ledger: DataFrame) -> DataFrame:
    """One row per non-NULL ``tool_id``: its latest ledger row, columns unchanged.

    ``row_number() == 1`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so each map task forwards at most one row per item: a hot item costs
    no more shuffle than a cold one.
    """
    w = Window.partitionBy("tool_id").orderBy(*latest_first())
    return (ledger.where(F.col("tool_id").isNotNull())
                  .withColumn("_rn", F.row_number().over(w))
                  .where(F.col("_rn") == 1).drop("_rn"))


def current_holders(ledger: DataFrame) -> DataFrame:
    """(tool_id, holder): the latest row's borrower when it is a check-out, else NULL."""
    return latest_event(ledger.select("id", "tool_id", "user_name", "action", "ts")).select(
        "tool_id", holder_of().alias("holder"))


def named_holder(col: Column | str = "user_name") -> Column:
    """A holder that gets a held-items list: not NULL, not empty and not the guest login."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "") & (c != GUEST)


def items_held(tools: DataFrame, ledger: DataFrame) -> DataFrame:
    """(user_name, id, name, category) for catalog items whose latest row is a named check-out.

    The ranking happens before any filter on user or action; filtering first would
    pick an older row and change the answer.
    """
    latest = latest_event(ledger.select("id", "tool_id", "user_name", "action", "ts"))
    held = latest.where((F.col("action") == CHECK_OUT) & named_holder()).select("tool_id", "user_name")
    items = tools.select("id", "name", "category")
    return (held.join(items, held.tool_id == items.id, "inner")
                .select("user_name", "id", "name", "category"))


def items_held_page(tools: DataFrame, ledger: DataFrame, user: str | None = None) -> DataFrame:
    """``items_held`` in page order: category, then name, ascending with NULLs last.

    With ``user``, only that user's items (exact name); the guest login and an empty
    name get no list, as on the page.
    """
    held = items_held(tools, ledger)
    if user is not None:
        held = held.where(F.col("user_name") == user) if user not in ("", GUEST) else held.limit(0)
    return held.orderBy(F.col("category").asc_nulls_last(), F.col("name").asc_nulls_last(), "id")


def held_counts(tools: DataFrame, ledger: DataFrame) -> DataFrame:
    """(user_name, items): how many catalog items (not units) each named user holds."""
    return items_held(tools, ledger).groupBy("user_name").agg(F.count(F.lit(1)).alias("items"))


def holderless_units(tools: DataFrame, ledger: DataFrame) -> DataFrame:
    """Items with units out but no holder: only an admin can check those units in.

    Custody follows the latest ledger row alone, so after "A out, B out, B in" one
    unit is still out and nobody holds it. Returns (id, name, current_out,
    last_action, last_ts) for catalog items whose stored counter is above zero and
    whose latest row is not a check-out (or who have no ledger rows).
    """
    latest = latest_event(ledger.select("id", "tool_id", "user_name", "action", "ts")).select(
        "tool_id", F.col("action").alias("last_action"), F.col("ts").alias("last_ts"))
    items = tools.select("id", "name", F.coalesce(F.col("current_out"), F.lit(0)).alias("current_out"))
    j = items.where(F.col("current_out") > 0).join(latest, items.id == latest.tool_id, "left")
    holderless = F.coalesce(F.col("last_action") != CHECK_OUT, F.lit(True))
    return j.where(holderless).select("id", "name", "current_out", "last_action", "last_ts")


def custody_as_of(ledger: DataFrame, at: dt.datetime) -> DataFrame:
    """(tool_id, holder, last_ts) from the rows stamped at or before ``at``."""
    past = ledger.where(F.col("ts").isNotNull() & (F.col("ts") <= F.lit(at)))
    return latest_event(past.select("id", "tool_id", "user_name", "action", "ts")).select(
        "tool_id", holder_of().alias("holder"), F.col("ts").alias("last_ts"))


def custody_intervals(ledger: DataFrame) -> DataFrame:
    """One custody period per check-out, closed by the item's next dated row (any action).

    The next row is found with the chunked neighbour lookup rather than one window
    per item, so an item with a third of the ledger still spreads over every task.
    """
    dated = (ledger.where(F.col("tool_id").isNotNull() & F.col("ts").isNotNull())
                   .select("id", "tool_id", "user_name", "action", "ts"))
    paired = neighbour_rows(dated, "tool_id", ["ts", "id"], ["ts", "action"], direction="next")
    return (paired.where(F.col("action") == CHECK_OUT)
                  .select(F.col("id").alias("out_id"), "tool_id", F.col("user_name").alias("holder"),
                          F.col("ts").alias("start_ts"), F.col("next_ts").alias("end_ts"),
                          F.col("next_action").alias("closed_by")))


def holder_history(tools: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every custody period with its borrower, item name and length in hours.

    (holder, tool_id, name, out_id, start_ts, end_ts, closed_by, hours); ``name`` is
    NULL for items no longer in the catalog and ``hours`` is NULL while the period
    is still open.
    """
    iv = custody_intervals(ledger)
    names = tools.select(F.col("id").alias("_tid"), "name")
    micros = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    return (iv.join(names, iv.tool_id == names._tid, "left")
              .select("holder", "tool_id", "name", "out_id", "start_ts", "end_ts", "closed_by",
                      (micros.cast("double") / F.lit(3_600_000_000.0)).alias("hours")))


def loans(ledger: DataFrame) -> DataFrame:
    """Closed loans: a check-out whose next row is a check-in, with its length in hours."""
    iv = custody_intervals(ledger).where(F.col("closed_by") == CHECK_IN)
    micros = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    return iv.withColumn("hours", micros.cast("double") / F.lit(3_600_000_000.0))


def loan_duration_by_category(tools: DataFrame, ledger: DataFrame) -> DataFrame:
    """(category, loans, mean_hours, max_hours) over loans of catalog items."""
    cat = tools.select("id", "category")
    lo = loans(ledger)
    return (lo.join(cat, lo.tool_id == cat.id, "inner")
              .groupBy("category")
              .agg(F.count(F.lit(1)).alias("loans"), F.avg("hours").alias("mean_hours"),
                   F.max("hours").alias("max_hours")))


def loan_duration_quantiles(tools: DataFrame, ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(category, loans, p50_hours, p90_hours) with mergeable approximate percentiles.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), so a category with billions of loans costs the same memory as a
    small one, and the sketches merge map-side before the shuffle.
    """
    cat = tools.select("id", "category")
    lo = loans(ledger)
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (lo.join(cat, lo.tool_id == cat.id, "inner")
              .groupBy("category")
              .agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
              .select("category", "loans", F.col("_q")[0].alias("p50_hours"),
                      F.col("_q")[1].alias("p90_hours")))


def longest_open_loans(tools: DataFrame, ledger: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` items whose latest row is the oldest dated check-out, ranked 1..n."""
    latest = latest_event(ledger.select("id", "tool_id", "user_name", "action", "ts"))
    open_ = latest.where((F.col("action") == CHECK_OUT) & F.col("ts").isNotNull())
    ensure_checkpoint_dir(ledger.sparkSession)
    top = open_.orderBy("ts", "tool_id").limit(n)
    # At most n rows, checkpointed so the name lookup and the result share one pass.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("ts", "tool_id")).cast("int")).checkpoint()
    # Reduce the catalog to those ids first, then join the two small sides.
    ids = F.broadcast(ranked.select(F.col("tool_id").alias("_want")).distinct())
    names = tools.select(F.col("id").alias("_tid"), F.col("name")).join(ids, F.col("_tid") == ids._want, "left_semi")
    return (ranked.join(names, ranked.tool_id == names._tid, "left")
                  .select("rank", "tool_id", "name", F.col("user_name").alias("holder"),
                          F.col("ts").alias("since_ts")))


def non_holder_checkins(ledger: DataFrame) -> DataFrame:
    """Check-ins whose preceding row is a check-out by someone else (NULLs count as different)."""
    rows = ledger.where(F.col("tool_id").isNotNull()).select("id", "tool_id", "user_name", "action", "ts")
    paired = neighbour_rows(rows, "tool_id", replay_order(), ["action", "user_name"], direction="prev")
    same = F.coalesce(F.col("prev_user_name") == F.col("user_name"), F.lit(False))
    return (paired.where((F.col("action") == CHECK_IN) & (F.col("prev_action") == CHECK_OUT) & ~same)
                  .select("id", "tool_id", "user_name", F.col("prev_user_name").alias("holder_before")))
