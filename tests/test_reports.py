"""Each read-only report equals its SQL statement, on the clean and the odd tables."""

import pytest

from toolcrib.plans import reports as R
from tests.oracle import check_against_sql

CASES = {
    "tools_in_category": (R.tools_in_category, R.TOOLS_IN_CATEGORY_SQL,
                          ["id", "name", "category", "quantity", "current_out", "available_qty"]),
    "available_quantity": (R.available_quantity, R.AVAILABLE_QUANTITY_SQL, ["id", "available_qty"]),
    "tool_status_view": (R.tool_status_view, R.TOOL_STATUS_VIEW_SQL,
                         ["id", "name", "quantity", "current_out", "available_qty"]),
    "search_tools_by_name": (R.search_tools_by_name, R.SEARCH_TOOLS_BY_NAME_SQL, ["id", "name"]),
    "tool_status_board": (R.tool_status_board, R.TOOL_STATUS_BOARD_SQL,
                          ["id", "name", "quantity", "current_out", "available", "holder", "status"]),
    "category_status_page": (R.category_status_page, R.CATEGORY_STATUS_PAGE_SQL,
                             ["id", "name", "quantity", "current_out", "available", "holder", "status"]),
    "route_by_category": (R.route_by_category, R.ROUTE_BY_CATEGORY_SQL, ["id", "category", "position", "kind"]),
    "near_duplicate_tool_names": (R.near_duplicate_tool_names, R.NEAR_DUPLICATE_TOOL_NAMES_SQL,
                                  ["folded_name", "id", "name"]),
    "category_utilization": (R.category_utilization, R.CATEGORY_UTILIZATION_SQL,
                             ["category", "items", "units", "units_out", "utilization"]),
    "photo_coverage_by_category": (R.photo_coverage_by_category, R.PHOTO_COVERAGE_BY_CATEGORY_SQL,
                                   ["category", "items", "with_photos", "share"]),
    "low_stock_supplies": (R.low_stock_supplies, R.LOW_STOCK_SUPPLIES_SQL,
                           ["id", "name", "quantity", "reorder_threshold"]),
    "supply_reorder_by_location": (R.supply_reorder_by_location, R.SUPPLY_REORDER_BY_LOCATION_SQL,
                                   ["location", "category", "supplies", "units_short"]),
    "latest_event_per_tool": (R.latest_event_per_tool, R.LATEST_EVENT_PER_TOOL_SQL,
                              ["id", "tool_id", "user_name", "action", "ts"]),
    "current_holders": (R.current_holders, R.CURRENT_HOLDERS_SQL, ["tool_id", "holder"]),
    "tools_held_by_user": (R.tools_held_by_user, R.TOOLS_HELD_BY_USER_SQL, ["user_name", "id", "name", "category"]),
    "held_counts_per_user": (R.held_counts_per_user, R.HELD_COUNTS_PER_USER_SQL, ["user_name", "items"]),
    "custody_as_of": (R.custody_as_of, R.CUSTODY_AS_OF_SQL, ["tool_id", "holder", "last_ts"]),
    "holder_history": (R.holder_history, R.HOLDER_HISTORY_SQL,
                       ["holder", "tool_id", "name", "out_id", "start_ts", "end_ts", "closed_by", "hours"]),
    "holderless_units": (R.holderless_units, R.HOLDERLESS_UNITS_SQL,
                         ["id", "name", "current_out", "last_action", "last_ts"]),
    "custody_intervals": (R.custody_intervals, R.CUSTODY_INTERVALS_SQL,
                          ["out_id", "tool_id", "holder", "start_ts", "end_ts", "closed_by"]),
    "loan_duration_by_category": (R.loan_duration_by_category, R.LOAN_DURATION_BY_CATEGORY_SQL,
                                  ["category", "loans", "mean_hours", "max_hours"]),
    "longest_open_loans": (R.longest_open_loans, R.LONGEST_OPEN_LOANS_SQL,
                           ["rank", "tool_id", "name", "holder", "since_ts"]),
    "non_holder_checkins": (R.non_holder_checkins, R.NON_HOLDER_CHECKINS_SQL,
                            ["id", "tool_id", "user_name", "holder_before"]),
    "recent_activity_feed": (R.recent_activity_feed, R.RECENT_ACTIVITY_FEED_SQL,
                             ["id", "ts", "user_name", "action", "tool_name"]),
    "recent_notes_per_log": (R.recent_notes_per_log, R.RECENT_NOTES_PER_LOG_SQL,
                             ["log", "id", "user_name", "entry", "ts"]),
    "roster_names": (R.roster_names, R.ROSTER_NAMES_SQL, ["rank", "name"]),
    "top_borrowers": (R.top_borrowers, R.TOP_BORROWERS_SQL, ["rank", "user_name", "check_outs"]),
    "busiest_tools": (R.busiest_tools, R.BUSIEST_TOOLS_SQL, ["rank", "tool_id", "name", "events"]),
    "daily_lending_counts": (R.daily_lending_counts, R.DAILY_LENDING_COUNTS_SQL,
                             ["day", "check_outs", "check_ins", "users", "tools"]),
    "user_activity_summary": (R.user_activity_summary, R.USER_ACTIVITY_SUMMARY_SQL,
                              ["user_name", "check_outs", "check_ins", "tools", "first_ts", "last_ts"]),
    "idle_tools": (R.idle_tools, R.IDLE_TOOLS_SQL, ["id", "name", "category", "last_ts"]),
    "unrostered_borrowers": (R.unrostered_borrowers, R.UNROSTERED_BORROWERS_SQL,
                             ["user_name", "rows", "near_match"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf01, name):
    job, sql, cols = CASES[name]
    check_against_sql(job(spark, sf01), sf01, sql, label=name, columns=cols)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    job, sql, cols = CASES[name]
    check_against_sql(job(spark, odd), odd, sql, label=name, columns=cols)


def test_held_items_for_one_user_and_guest(spark):
    import datetime as dt
    from toolcrib.operators import custody
    from toolcrib.schemas import LEDGER, TOOLS
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    tools = spark.createDataFrame([(1, "Saw", "Power Tools", 1, 1, None, None), (2, "Drill", "Power Tools", 1, 1, None, None),
                                   (3, "Step", "Ladders", 1, 1, None, None)], TOOLS)
    ledger = spark.createDataFrame([(1, 1, "ana", "check_out", t0), (2, 2, "Guest", "check_out", t0),
                                    (3, 3, "ana", "check_out", t0), (4, 3, "ana", "check_in", t0 + dt.timedelta(hours=1)),
                                    (5, 9, "ana", "check_out", t0)], LEDGER)
    assert [r.id for r in custody.items_held_page(tools, ledger, "ana").collect()] == [1]
    assert custody.items_held_page(tools, ledger, "Guest").count() == 0
    assert custody.items_held_page(tools, ledger, "").count() == 0
    holders = {r.tool_id: r.holder for r in custody.current_holders(ledger).collect()}
    assert holders == {1: "ana", 2: "Guest", 3: None, 9: "ana"}
