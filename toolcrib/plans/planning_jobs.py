"""Planning jobs over catalog, ledger and clicks: purchases, daily demand, kits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.operators import forecast, planning, supplies
from toolcrib.plans.lending_jobs import LEDGER_COLS
from toolcrib.session import run_dir
from toolcrib.sources.tables import Tables, write_snapshot

#: The last quarter, to prove the forecast on, and the next one.
QUARTERS = [dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)]


def tool_purchase_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many more units of each item it takes so that no check-out is refused for lack of stock."""
    t = Tables(spark, base_dir)
    return planning.purchase_plan(t("tools", ["id", "name", "quantity", "current_out"]),
                                  t("requests", ["id", "tool_id", "action", "ts"]))


def category_units_out_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and items of each category that are out at the end of every day."""
    t = Tables(spark, base_dir)
    return planning.units_out_by_day(t("tools", ["id", "category"]), t("ledger", ["id", "tool_id", "action", "ts"]))


def items_borrowed_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 pairs of items that the same people most often borrow on the same day."""
    t = Tables(spark, base_dir)
    return planning.borrowed_together(t("tools", ["id", "name"]), t("ledger", LEDGER_COLS))


def restock_supplies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries and purchases that bring every low stock back to its threshold."""
    return supplies.restock_plan(Tables(spark, base_dir)("supplies"))


def extract_supply_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplies and units that the free-text logs mention."""
    t = Tables(spark, base_dir)
    return supplies.supply_mentions(t("notes"), t("supplies", ["name"]))


def forecast_category_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly check-outs of each category, forecast for the last quarter and the next; writes the error of the former."""
    t = Tables(spark, base_dir)
    out = run_dir(spark, "forecast")
    for number, cutoff in enumerate(QUARTERS):
        demand = forecast.weekly_demand(t("tools", ["id", "category"]), t("ledger", LEDGER_COLS), cutoff)
        write_snapshot(forecast.forecast_demand(demand, cutoff, known=number == 0), f"{out}/forecasts", mode="append")
    rows = spark.read.parquet(f"{out}/forecasts")
    errors = [F.sum(F.abs(F.col(c) - F.col("actual"))).alias(f"{c}_error") for c in ("forecast", "mean")]
    write_snapshot(rows.where("actual IS NOT NULL").groupBy("cutoff").agg(*errors), f"{out}/errors")
    return rows.drop("mean")


# The counter after each row, with unlimited stock: step n of an item applies its n-th click.
TOOL_PURCHASE_PLAN_SQL = """
WITH RECURSIVE
k AS (SELECT r.tool_id, r.action, row_number() OVER (PARTITION BY r.tool_id ORDER BY r.ts, r.id) AS rn
      FROM (SELECT DISTINCT id, tool_id, action, ts FROM requests) r JOIN tools t ON t.id = r.tool_id),
f(tool_id, rn, action, units) AS (
  SELECT id, 0, CAST(NULL AS VARCHAR), CAST(coalesce(current_out, 0) AS BIGINT) FROM tools
  UNION ALL
  SELECT k.tool_id, k.rn, k.action,
         CASE k.action WHEN 'check_out' THEN f.units + 1
                       WHEN 'check_in' THEN greatest(f.units - 1, 0) ELSE f.units END
  FROM f JOIN k ON k.tool_id = f.tool_id AND k.rn = f.rn + 1)
SELECT t.id, t.name, t.quantity, max(f.units) AS peak_out, max(f.units) - coalesce(t.quantity, 0) AS units_short
FROM f JOIN tools t ON t.id = f.tool_id WHERE f.action = 'check_out'
GROUP BY t.id, t.name, t.quantity HAVING max(f.units) > coalesce(t.quantity, 0)"""

# Every item's counter on every day, added up per category.
CATEGORY_UNITS_OUT_BY_DAY_SQL = """
WITH RECURSIVE
l AS (SELECT l.id, l.tool_id, l.action, l.ts, CAST(l.ts AT TIME ZONE 'UTC' AS DATE) AS day,
             row_number() OVER (PARTITION BY l.tool_id ORDER BY l.ts, l.id) AS rn
      FROM ledger l JOIN tools t ON t.id = l.tool_id WHERE l.ts IS NOT NULL),
f(tool_id, rn, day, units) AS (
  SELECT tool_id, 0, CAST(NULL AS DATE), CAST(0 AS BIGINT) FROM l WHERE rn = 1
  UNION ALL
  SELECT l.tool_id, l.rn, l.day,
         CASE l.action WHEN 'check_out' THEN f.units + 1
                       WHEN 'check_in' THEN greatest(f.units - 1, 0) ELSE f.units END
  FROM f JOIN l ON l.tool_id = f.tool_id AND l.rn = f.rn + 1),
last AS (SELECT tool_id, day, arg_max(units, rn) AS units FROM f WHERE rn > 0 GROUP BY tool_id, day),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM l),
grid AS (SELECT days.day, t.id, t.category FROM days, tools t)
SELECT g.day, g.category, CAST(sum(coalesce(last.units, 0)) AS BIGINT) AS units_out,
       count(*) FILTER (last.units > 0) AS items_out
FROM grid g ASOF LEFT JOIN last ON last.tool_id = g.id AND last.day <= g.day
GROUP BY g.day, g.category"""

ITEMS_BORROWED_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_name, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, tool_id FROM ledger
           WHERE action = 'check_out' AND tool_id IS NOT NULL AND ts IS NOT NULL AND user_name NOT IN ('', 'Guest')),
p AS (SELECT a.tool_id AS tool_a, b.tool_id AS tool_b, count(*) AS together
      FROM b a JOIN b ON b.user_name = a.user_name AND b.day = a.day AND b.tool_id > a.tool_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY together DESC, tool_a, tool_b) AS INTEGER) AS rank FROM p)
SELECT r.rank, r.tool_a, r.tool_b, ta.name AS name_a, tb.name AS name_b, r.together
FROM r LEFT JOIN tools ta ON ta.id = r.tool_a LEFT JOIN tools tb ON tb.id = r.tool_b WHERE r.rank <= 100"""
