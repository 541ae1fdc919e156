"""Demand forecasts: weekly check-outs per category, continued by their trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.operators.custody import CHECK_OUT

#: Weeks that a trend is fitted on, and weeks that it is continued for.
HISTORY, AHEAD = 52, 13
WEEK = 7 * 24 * 3600


def weekly_demand(tools: DataFrame, ledger: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """(category, week, demand): check-outs in each seven-day week, counted from ``cutoff`` (week 0) both ways."""
    taken = ledger.where((F.col("action") == CHECK_OUT) & F.col("ts").isNotNull() & F.col("tool_id").isNotNull())
    week = F.floor((F.unix_micros("ts") - F.unix_micros(F.lit(cutoff))) / (WEEK * 1_000_000)).cast("int")
    per_item = taken.groupBy("tool_id", week.alias("week")).agg(F.count(F.lit(1)).alias("_n"))
    items = tools.where("category IS NOT NULL").select("id", "category")
    return per_item.join(items, F.col("tool_id") == F.col("id")).groupBy("category", "week").agg(F.sum("_n").alias("demand"))


def forecast_demand(demand: DataFrame, cutoff: dt.datetime, known: bool) -> DataFrame:
    """(cutoff, category, week_start, forecast, actual, mean) for the weeks after ``cutoff``.

    A straight line through each category's last ``HISTORY`` weeks is continued, never below
    zero. A shorter history counts from its first week with demand. ``mean`` is the plain weekly
    mean of those weeks, to compare with. ``actual`` is NULL unless the weeks are ``known``.
    """
    past = demand.where(F.col("week") < 0)
    first = past.groupBy("category").agg(F.greatest(F.min("week"), F.lit(-HISTORY)).alias("first"))
    weeks = first.select("category", F.explode(F.sequence("first", F.lit(-1))).alias("week"))
    filled = weeks.join(past, ["category", "week"], "left").withColumn("demand", F.coalesce("demand", F.lit(0)))
    lines = filled.groupBy("category").agg(
        F.coalesce(F.regr_slope("demand", "week"), F.lit(0.0)).alias("slope"), F.avg("demand").alias("level"),
        F.avg("week").alias("middle"), (F.sum("demand") / HISTORY).alias("mean"))
    ahead = lines.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1)))).join(demand, ["category", "week"], "left")
    forecast = F.greatest(F.col("level") + F.col("slope") * (F.col("week") - F.col("middle")), F.lit(0.0))
    actual = F.coalesce("demand", F.lit(0)) if known else F.lit(None).cast("long")
    return ahead.select(F.lit(cutoff.date()).alias("cutoff"), "category",
                        F.date_add(F.lit(cutoff.date()), F.col("week") * 7).alias("week_start"),
                        forecast.alias("forecast"), actual.cast("long").alias("actual"), "mean")
