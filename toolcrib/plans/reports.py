"""Read-only reports over the catalog, the ledger, the notes and the roster."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from toolcrib.functions.text import WHITESPACE_SQL
from toolcrib.operators import activity, catalog, custody
from toolcrib.sources.tables import Tables

UTC = dt.timezone.utc
#: Default parameters of the page-like reports.
PAGE_CATEGORY = "Power Tools"
SEARCH_PATTERN = "ÉTAUX|1.5"
BROWSE_CATEGORY, BROWSE_PATTERN = "Ladders", "step|EXTENSION"
CUSTODY_AS_OF = dt.datetime(2026, 1, 1, tzinfo=UTC)
IDLE_SINCE = dt.datetime(2026, 4, 1, tzinfo=UTC)

LEDGER_COLS = ["id", "tool_id", "user_name", "action", "ts"]
ITEM_COLS = ["id", "name", "category", "quantity", "current_out"]

# SQL fragment: the latest ledger row per item (NULL ts latest, then greatest id).
_LATEST_SQL = """
  SELECT * FROM ledger WHERE tool_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tool_id ORDER BY ts DESC NULLS FIRST, id DESC) = 1"""
# SQL fragment: a form's strip() of outer whitespace.
_STRIP = f"({WHITESPACE_SQL})"


# ---------------------------------------------------------------- catalog pages

def tools_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category page list: one category's items with clamped availability."""
    return catalog.items_in_category(Tables(spark, base_dir)("tools", ITEM_COLS), PAGE_CATEGORY)


TOOLS_IN_CATEGORY_SQL = f"""
SELECT id, name, category, quantity, current_out,
       CAST(greatest(coalesce(quantity, 0) - coalesce(current_out, 0), 0) AS INTEGER) AS available_qty
FROM tools WHERE category = '{PAGE_CATEGORY}'"""


def available_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clamped availability of every item."""
    return catalog.available_clamped(Tables(spark, base_dir)("tools", ITEM_COLS))


AVAILABLE_QUANTITY_SQL = """
SELECT id, CAST(greatest(coalesce(quantity, 0) - coalesce(current_out, 0), 0) AS INTEGER) AS available_qty
FROM tools"""


def tool_status_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored status view with signed availability."""
    return catalog.item_status(Tables(spark, base_dir)("tools", ITEM_COLS))


TOOL_STATUS_VIEW_SQL = """
SELECT id, name, quantity, current_out, quantity - current_out AS available_qty FROM tools"""


def search_tools_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog items whose name matches the search pattern, ignoring case."""
    return catalog.search_items(Tables(spark, base_dir)("tools", ["id", "name"]), SEARCH_PATTERN)


SEARCH_TOOLS_BY_NAME_SQL = f"""
SELECT id, name FROM tools WHERE regexp_matches(name, '(?i)' || '{SEARCH_PATTERN}')"""


def tool_status_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item: counts, signed availability, holder and status label."""
    t = Tables(spark, base_dir)
    return catalog.status_board(t("tools", ITEM_COLS), t("ledger", LEDGER_COLS))


_BOARD_SQL = """
SELECT t.id, t.name, coalesce(t.quantity, 0) AS quantity, coalesce(t.current_out, 0) AS current_out,
       coalesce(t.quantity, 0) - coalesce(t.current_out, 0) AS available, h.holder,
       CASE WHEN coalesce(t.quantity, 0) - coalesce(t.current_out, 0) > 0
              THEN 'Available (' || CAST(coalesce(t.quantity, 0) - coalesce(t.current_out, 0) AS VARCHAR) || ')'
            WHEN h.holder IS NOT NULL AND h.holder <> '' THEN 'Unavailable — held by ' || h.holder
            ELSE 'Unavailable' END AS status
FROM {items} t
LEFT JOIN (SELECT tool_id, CASE WHEN action = 'check_out' THEN user_name END AS holder
           FROM ({latest})) h ON h.tool_id = t.id"""

TOOL_STATUS_BOARD_SQL = _BOARD_SQL.format(items="tools", latest=_LATEST_SQL)


def category_status_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The browse page: one category, filtered by a name search, with holders and labels."""
    t = Tables(spark, base_dir)
    return catalog.category_status_page(t("tools", ITEM_COLS), t("ledger", LEDGER_COLS),
                                        BROWSE_CATEGORY, BROWSE_PATTERN)


CATEGORY_STATUS_PAGE_SQL = _BOARD_SQL.format(
    items=f"(SELECT * FROM tools WHERE category = '{BROWSE_CATEGORY}' "
          f"AND regexp_matches(name, '(?i)' || '{BROWSE_PATTERN}'))",
    latest=_LATEST_SQL)


def route_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's category position and whether it is stock or a text log."""
    return catalog.route_by_category(Tables(spark, base_dir)("tools", ["id", "category"]))


ROUTE_BY_CATEGORY_SQL = """
SELECT id, category,
       CAST(list_position(['Power Tools', 'Hand Tools', 'Ladders', 'Extension Cords',
            'Masking & Protection', 'Batteries', 'Blankets & Drop Cloths', 'Extra Material',
            'Bags / Accessories', 'Vacuums / Fans', 'Uncommon Tools'], category) - 1 AS INTEGER) AS position,
       CASE category WHEN 'Extra Material' THEN 'extra' WHEN 'Bags / Accessories' THEN 'bags'
            ELSE 'stock' END AS kind
FROM tools"""


def near_duplicate_tool_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose names collide ignoring case and outer whitespace."""
    return catalog.near_duplicate_names(Tables(spark, base_dir)("tools", ["id", "name"]))


NEAR_DUPLICATE_TOOL_NAMES_SQL = f"""
WITH f AS (SELECT id, name, lower(trim(name, {_STRIP})) AS folded_name FROM tools WHERE name IS NOT NULL)
SELECT folded_name, id, name FROM f
WHERE folded_name IN (SELECT folded_name FROM f GROUP BY folded_name HAVING min(id) <> max(id))"""


def category_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: items, units, units lent and the lent share."""
    return catalog.category_utilization(Tables(spark, base_dir)("tools", ITEM_COLS))


CATEGORY_UTILIZATION_SQL = """
SELECT category, count(*) AS items, sum(coalesce(quantity, 0)) AS units,
       sum(coalesce(current_out, 0)) AS units_out,
       CASE WHEN sum(coalesce(quantity, 0)) <> 0
            THEN sum(coalesce(current_out, 0)) / sum(coalesce(quantity, 0)) END AS utilization
FROM tools GROUP BY category"""


def photo_coverage_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: how many items carry a stored photo pair."""
    return catalog.photo_coverage(
        Tables(spark, base_dir)("tools", ["category", "image_full", "image_thumb"]))


PHOTO_COVERAGE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS items,
       count(*) FILTER (WHERE octet_length(image_full) > 0 AND octet_length(image_thumb) > 0) AS with_photos,
       (count(*) FILTER (WHERE octet_length(image_full) > 0 AND octet_length(image_thumb) > 0)) / count(*) AS share
FROM tools GROUP BY category"""


def low_stock_supplies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplies at or below their reorder threshold."""
    return catalog.low_stock_supplies(
        Tables(spark, base_dir)("supplies", ["id", "name", "quantity", "reorder_threshold"]))


LOW_STOCK_SUPPLIES_SQL = """
SELECT id, name, quantity, reorder_threshold FROM supplies WHERE quantity <= reorder_threshold"""


def supply_reorder_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low-stock supplies grouped by location and category name, with units short."""
    t = Tables(spark, base_dir)
    return catalog.supply_reorder_by_location(
        t("supplies", ["category_id", "quantity", "reorder_threshold", "location"]), t("categories"))


SUPPLY_REORDER_BY_LOCATION_SQL = """
SELECT s.location, c.name AS category, count(*) AS supplies,
       sum(greatest(s.reorder_threshold - s.quantity, 0)) AS units_short
FROM supplies s LEFT JOIN categories c ON c.id = s.category_id
WHERE s.quantity <= s.reorder_threshold GROUP BY s.location, c.name"""


# ---------------------------------------------------------------- custody

def latest_event_per_tool(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's latest ledger row."""
    return custody.latest_event(Tables(spark, base_dir)("ledger", LEDGER_COLS))


LATEST_EVENT_PER_TOOL_SQL = f"SELECT id, tool_id, user_name, action, ts FROM ({_LATEST_SQL})"


def current_holders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who holds each item now."""
    return custody.current_holders(Tables(spark, base_dir)("ledger", LEDGER_COLS))


CURRENT_HOLDERS_SQL = f"""
SELECT tool_id, CASE WHEN action = 'check_out' THEN user_name END AS holder FROM ({_LATEST_SQL})"""


def tools_held_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every named user, the catalog items they hold, in page order."""
    t = Tables(spark, base_dir)
    return custody.items_held_page(t("tools", ["id", "name", "category"]), t("ledger", LEDGER_COLS))


_HELD_SQL = f"""
SELECT l.user_name, t.id, t.name, t.category FROM ({_LATEST_SQL}) l JOIN tools t ON t.id = l.tool_id
WHERE l.action = 'check_out' AND l.user_name IS NOT NULL AND l.user_name <> '' AND l.user_name <> 'Guest'"""
TOOLS_HELD_BY_USER_SQL = _HELD_SQL


def held_counts_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many catalog items each named user holds."""
    t = Tables(spark, base_dir)
    return custody.held_counts(t("tools", ["id", "name", "category"]), t("ledger", LEDGER_COLS))


HELD_COUNTS_PER_USER_SQL = f"SELECT user_name, count(*) AS items FROM ({_HELD_SQL}) GROUP BY user_name"


def holderless_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with units out that nobody holds, which only an admin can check in."""
    t = Tables(spark, base_dir)
    return custody.holderless_units(t("tools", ["id", "name", "current_out"]), t("ledger", LEDGER_COLS))


HOLDERLESS_UNITS_SQL = f"""
SELECT t.id, t.name, coalesce(t.current_out, 0) AS current_out, l.action AS last_action, l.ts AS last_ts
FROM tools t LEFT JOIN ({_LATEST_SQL}) l ON l.tool_id = t.id
WHERE coalesce(t.current_out, 0) > 0 AND coalesce(l.action <> 'check_out', true)"""


def custody_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who held each item at the start of 2026."""
    return custody.custody_as_of(Tables(spark, base_dir)("ledger", LEDGER_COLS), CUSTODY_AS_OF)


CUSTODY_AS_OF_SQL = """
SELECT tool_id, CASE WHEN action = 'check_out' THEN user_name END AS holder, ts AS last_ts
FROM ledger WHERE tool_id IS NOT NULL AND ts IS NOT NULL AND ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY tool_id ORDER BY ts DESC, id DESC) = 1"""


def custody_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Custody periods: each check-out until the item's next ledger row."""
    return custody.custody_intervals(Tables(spark, base_dir)("ledger", LEDGER_COLS))


_INTERVALS_SQL = """
SELECT id AS out_id, tool_id, user_name AS holder, ts AS start_ts, end_ts, closed_by FROM (
  SELECT *, lead(ts) OVER w AS end_ts, lead(action) OVER w AS closed_by FROM ledger
  WHERE tool_id IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY tool_id ORDER BY ts, id)) WHERE action = 'check_out'"""
CUSTODY_INTERVALS_SQL = _INTERVALS_SQL

def holder_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every custody period per borrower, with item name and length."""
    t = Tables(spark, base_dir)
    return custody.holder_history(t("tools", ["id", "name"]), t("ledger", LEDGER_COLS))


HOLDER_HISTORY_SQL = f"""
SELECT i.holder, i.tool_id, t.name, i.out_id, i.start_ts, i.end_ts, i.closed_by,
       (epoch_us(i.end_ts) - epoch_us(i.start_ts)) / 3600000000.0 AS hours
FROM ({_INTERVALS_SQL}) i LEFT JOIN tools t ON t.id = i.tool_id"""

_LOANS_SQL = f"""
SELECT t.category, (epoch_us(i.end_ts) - epoch_us(i.start_ts)) / 3600000000.0 AS hours
FROM ({_INTERVALS_SQL}) i JOIN tools t ON t.id = i.tool_id WHERE i.closed_by = 'check_in'"""


def loan_duration_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and longest closed-loan length per category."""
    t = Tables(spark, base_dir)
    return custody.loan_duration_by_category(t("tools", ["id", "category"]), t("ledger", LEDGER_COLS))


LOAN_DURATION_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS loans, avg(hours) AS mean_hours, max(hours) AS max_hours
FROM ({_LOANS_SQL}) GROUP BY category"""


def approx_loan_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile loan length per category."""
    t = Tables(spark, base_dir)
    return custody.loan_duration_quantiles(t("tools", ["id", "category"]), t("ledger", LEDGER_COLS))


def longest_open_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 items out the longest."""
    t = Tables(spark, base_dir)
    return custody.longest_open_loans(t("tools", ["id", "name"]), t("ledger", LEDGER_COLS))


LONGEST_OPEN_LOANS_SQL = f"""
WITH o AS (SELECT * FROM ({_LATEST_SQL}) WHERE action = 'check_out' AND ts IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY ts, tool_id) AS INTEGER) AS rank, * FROM o QUALIFY rank <= 100)
SELECT r.rank, r.tool_id, t.name, r.user_name AS holder, r.ts AS since_ts
FROM r LEFT JOIN tools t ON t.id = r.tool_id"""


def non_holder_checkins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins logged by someone other than the preceding check-out's borrower."""
    return custody.non_holder_checkins(Tables(spark, base_dir)("ledger", LEDGER_COLS))


NON_HOLDER_CHECKINS_SQL = """
SELECT id, tool_id, user_name, holder_before FROM (
  SELECT *, lag(action) OVER w AS prev_action, lag(user_name) OVER w AS holder_before FROM ledger
  WHERE tool_id IS NOT NULL WINDOW w AS (PARTITION BY tool_id ORDER BY ts ASC NULLS LAST, id))
WHERE action = 'check_in' AND prev_action = 'check_out'
  AND NOT coalesce(holder_before = user_name, false)"""


# ---------------------------------------------------------------- activity

def recent_activity_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest 100 ledger events as readable lines."""
    t = Tables(spark, base_dir)
    return activity.activity_feed(t("ledger", LEDGER_COLS), t("tools", ["id", "name"]))


RECENT_ACTIVITY_FEED_SQL = """
WITH r AS (SELECT * FROM ledger ORDER BY ts DESC NULLS FIRST, id DESC LIMIT 100)
SELECT r.id, r.ts, r.user_name,
       CASE r.action WHEN 'check_out' THEN 'Checked Out' WHEN 'check_in' THEN 'Checked In' END AS action,
       coalesce(t.name, 'Tool #' || coalesce(CAST(r.tool_id AS VARCHAR), '')) AS tool_name
FROM r LEFT JOIN tools t ON t.id = r.tool_id"""


def recent_notes_per_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 newest entries of each free-text log."""
    return activity.recent_notes(Tables(spark, base_dir)("notes"))


RECENT_NOTES_PER_LOG_SQL = """
SELECT log, id, user_name, entry, ts FROM notes
QUALIFY row_number() OVER (PARTITION BY log ORDER BY ts DESC NULLS FIRST, id DESC) <= 50"""


def roster_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """All roster names in ascending order, numbered."""
    return activity.roster_names(Tables(spark, base_dir)("users", ["id", "name"]))


ROSTER_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS LAST, id) AS INTEGER) AS rank, name FROM users"""


def top_borrowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 names with the most check-outs."""
    return activity.top_borrowers(Tables(spark, base_dir)("ledger", ["user_name", "action"]))


TOP_BORROWERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY check_outs DESC, user_name) AS INTEGER) AS rank, user_name, check_outs
FROM (SELECT user_name, count(*) AS check_outs FROM ledger
      WHERE action = 'check_out' AND user_name IS NOT NULL GROUP BY user_name)
QUALIFY rank <= 20"""


def busiest_tools(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 items with the most ledger rows."""
    t = Tables(spark, base_dir)
    return activity.busiest_tools(t("ledger", ["tool_id"]), t("tools", ["id", "name"]))


BUSIEST_TOOLS_SQL = """
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY events DESC, tool_id) AS INTEGER) AS rank, tool_id, events
           FROM (SELECT tool_id, count(*) AS events FROM ledger WHERE tool_id IS NOT NULL GROUP BY tool_id)
           QUALIFY rank <= 20)
SELECT r.rank, r.tool_id, t.name, r.events FROM r LEFT JOIN tools t ON t.id = r.tool_id"""


def daily_lending_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: check-outs, check-ins, distinct borrowers and items."""
    return activity.daily_lending_counts(Tables(spark, base_dir)("ledger", LEDGER_COLS))


DAILY_LENDING_COUNTS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       count(*) FILTER (WHERE action = 'check_out') AS check_outs,
       count(*) FILTER (WHERE action = 'check_in') AS check_ins,
       count(DISTINCT user_name) AS users, count(DISTINCT tool_id) AS tools
FROM ledger WHERE ts IS NOT NULL GROUP BY 1"""


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per borrower: counts, distinct items, first and last activity."""
    return activity.user_activity_summary(Tables(spark, base_dir)("ledger", LEDGER_COLS))


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_name, count(*) FILTER (WHERE action = 'check_out') AS check_outs,
       count(*) FILTER (WHERE action = 'check_in') AS check_ins,
       count(DISTINCT tool_id) AS tools, min(ts) AS first_ts, max(ts) AS last_ts
FROM ledger WHERE user_name IS NOT NULL GROUP BY user_name"""


def idle_tools(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with no ledger activity since April 2026."""
    t = Tables(spark, base_dir)
    return activity.idle_tools(t("tools", ["id", "name", "category"]), t("ledger", ["tool_id", "ts"]),
                               IDLE_SINCE)


IDLE_TOOLS_SQL = """
SELECT t.id, t.name, t.category, (SELECT max(ts) FROM ledger l WHERE l.tool_id = t.id) AS last_ts
FROM tools t WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.tool_id = t.id AND l.ts IS NOT NULL
                               AND l.ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00')"""


def approx_distinct_borrowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct borrowers per item."""
    return activity.approx_distinct_borrowers(
        Tables(spark, base_dir)("ledger", ["tool_id", "user_name", "action"]))


def sampled_ledger_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of ledger rows."""
    return activity.sample_ledger(Tables(spark, base_dir)("ledger", LEDGER_COLS))


def unrostered_borrowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borrower names missing from the roster, with a likely roster match."""
    t = Tables(spark, base_dir)
    return activity.unrostered_borrowers(t("users", ["name"]), t("ledger", ["user_name"]))


UNROSTERED_BORROWERS_SQL = f"""
WITH n AS (SELECT user_name, count(*) AS rows FROM ledger WHERE user_name IS NOT NULL GROUP BY user_name),
u AS (SELECT lower(trim(name, {_STRIP})) AS f, min(name) AS near_match FROM users
      WHERE name IS NOT NULL GROUP BY 1)
SELECT n.user_name, n.rows, u.near_match FROM n
LEFT JOIN u ON u.f = lower(trim(n.user_name, {_STRIP}))
WHERE n.user_name NOT IN (SELECT name FROM users WHERE name IS NOT NULL)"""
