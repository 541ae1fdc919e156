"""Stock planning: how many units to buy, when they are out, and what is borrowed together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from toolcrib.functions.dates import utc_date
from toolcrib.operators.activity import names_for, top_ranked
from toolcrib.operators.custody import CHECK_OUT, named_holder, replay_order
from toolcrib.operators.lending import distinct_requests, step_of
from toolcrib.operators.sequence import counter_changes, counter_effects
from toolcrib.session import run_dir


def purchase_plan(tools: DataFrame, requests: DataFrame) -> DataFrame:
    """(id, name, quantity, peak_out, units_short) of items that run out in a batch of clicks.

    The clicks are replayed with unlimited stock, so ``peak_out`` is what the borrowers would
    have had out at once. With ``units_short`` more units no check-out is refused; with one less,
    at least one is.
    """
    steps = (distinct_requests(requests.select("id", "tool_id", "action", "ts")).where(F.col("tool_id").isNotNull())
             .select("id", "tool_id", "ts", step_of().alias("_d")).where("_d <> 0"))
    effects = counter_effects(steps, "tool_id", ["ts", "id"], "_d")
    peak = F.greatest(F.coalesce("current_out", F.lit(0)) + F.col("peak_shift"), F.col("peak_least"))
    short = F.col("peak_out") - F.coalesce("quantity", F.lit(0))
    return (tools.join(effects, F.col("id") == F.col("tool_id"))
            .select("id", "name", "quantity", peak.alias("peak_out"))
            .withColumn("units_short", short).where("units_short > 0"))


def units_out_by_day(tools: DataFrame, ledger: DataFrame) -> DataFrame:
    """(day, category, units_out, items_out) at the end of every day, for every category.

    Only the changes of a day are added up, per item and then per category. The calendar is
    filled per category, so days without events cost one row for each category and not for each
    item. Days run from the first to the last dated ledger row of a catalog item.
    """
    steps = ledger.where("tool_id IS NOT NULL AND ts IS NOT NULL").select("id", "tool_id", "ts", step_of().alias("_d"))
    changes = counter_changes(steps, "tool_id", replay_order(), "_d")
    daily = changes.groupBy("tool_id", utc_date("ts").alias("day")).agg(
        F.sum(F.col("after") - F.col("before")).alias("units"),
        F.sum((F.col("after") > 0).cast("long") - (F.col("before") > 0).cast("long")).alias("items"))
    categories = tools.select(F.col("id").alias("_id"), "category")
    moved = (daily.join(categories, F.col("tool_id") == F.col("_id")).groupBy("day", "category")
             .agg(F.sum("units").alias("units"), F.sum("items").alias("items")).checkpoint())
    first, last = moved.agg(F.min("day"), F.max("day")).first()
    calendar = tools.select("category").distinct().select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("_day"),
        F.col("category").alias("_category"))
    so_far = Window.partitionBy("_category").orderBy("_day")
    filled = calendar.join(moved, (F.col("_day") == F.col("day")) & F.col("_category").eqNullSafe(F.col("category")), "left")
    return filled.select(
        F.col("_day").alias("day"), F.col("_category").alias("category"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(f"{c}_out") for c in ("units", "items")])


#: Items of one part of a day's basket, and items whose pairs give the first lower bound.
BASKET_PART, BUSIEST = 1000, 64
#: Largest baskets that are looked up instead of being paired within.
MOST_LOOKED_UP = 1000


def _pair_counts(baskets: DataFrame) -> DataFrame:
    """(tool_a, tool_b, together): baskets that hold both items, for pairs that any basket holds.

    Large baskets are divided by item into parts; each part meets the whole basket in a group
    of its own, so one basket is shared by many tasks.
    """
    basket = ["user_name", "day"]
    sizes = baskets.groupBy(*basket).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    sized = baskets.join(sizes, basket).withColumn("_parts", F.ceil(F.col("_n") / BASKET_PART).cast("int"))
    one = sized.select(*basket, F.col("tool_id").alias("tool_a"),
                       F.pmod(F.hash("tool_id"), "_parts").alias("_part"))
    other = sized.select(*basket, F.col("tool_id").alias("tool_b"),
                         F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    return (one.join(other, [*basket, "_part"]).where("tool_a < tool_b")
            .groupBy("tool_a", "tool_b").agg(F.count(F.lit(1)).alias("together")))


def borrowed_together(tools: DataFrame, ledger: DataFrame, n: int = 100) -> DataFrame:
    """(rank, tool_a, tool_b, name_a, name_b, together): the ``n`` pairs most often borrowed on one day by one person.

    A basket holds the items that a named user checked out on a UTC day; the guest login stands
    for many people and has none. The counts are exact, but few pairs are formed. The busiest
    items alone have ``n`` pairs of some count or more, so no item in fewer baskets can be in the
    result. Nor can a pair that only a few baskets hold: the very largest baskets, one fewer than
    that count, are thus only looked up for pairs that others hold as well.
    """
    spark = ledger.sparkSession
    folder = run_dir(spark, "borrowed-together")
    taken = ledger.where((F.col("action") == CHECK_OUT) & named_holder() & F.col("tool_id").isNotNull()
                         & F.col("ts").isNotNull())
    taken.select("user_name", utc_date("ts").alias("day"), "tool_id").distinct().write.parquet(f"{folder}/baskets")
    baskets = spark.read.parquet(f"{folder}/baskets")
    items = baskets.groupBy("tool_id").agg(F.count(F.lit(1)).alias("_baskets"))
    busiest = F.broadcast(items.orderBy(F.col("_baskets").desc(), "tool_id").limit(BUSIEST).select("tool_id"))
    bound, pairs = (_pair_counts(baskets.join(busiest, "tool_id", "left_semi")).orderBy(F.col("together").desc()).limit(n)
                    .agg(F.min("together"), F.count(F.lit(1))).first())
    least = bound if pairs == n else 1
    if least > 1:
        baskets = baskets.join(items.where(F.col("_baskets") >= least), "tool_id", "left_semi")
    basket = ["user_name", "day"]
    sizes = baskets.groupBy(*basket).agg(F.count(F.lit(1)).alias("_n"))
    looked_up = min(least - 1, MOST_LOOKED_UP)
    largest = F.broadcast(sizes.orderBy(F.col("_n").desc(), *basket).limit(looked_up).select(*basket).checkpoint())
    counts = _pair_counts(baskets.join(largest, basket, "left_anti")).where(F.col("together") >= least - looked_up)
    inside = baskets.join(largest, basket, "left_semi")
    more = (counts.join(inside.withColumnRenamed("tool_id", "tool_a"), "tool_a")
            .join(inside.withColumnRenamed("tool_id", "tool_b"), [*basket, "tool_b"])
            .groupBy("tool_a", "tool_b").agg(F.count(F.lit(1)).alias("_more")))
    total = counts.join(more, ["tool_a", "tool_b"], "left").select(
        "tool_a", "tool_b", (F.col("together") + F.coalesce("_more", F.lit(0))).alias("together"))
    ranked = top_ranked(total, [F.col("together").desc(), F.col("tool_a"), F.col("tool_b")], n)
    for end in ("a", "b"):
        names = names_for(ranked, tools, f"tool_{end}").select(F.col("_tid").alias(f"tool_{end}"),
                                                              F.col("_tname").alias(f"name_{end}"))
        ranked = ranked.join(names, f"tool_{end}", "left")
    return ranked.select("rank", "tool_a", "tool_b", "name_a", "name_b", "together")
