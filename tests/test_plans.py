"""Plan checks: read-only reports stay in the JVM, never pair every row with every row,
and leave photo bytes on disk unless they need them."""

import contextlib
import io
import re

import pytest

from toolcrib.operators import changes
from toolcrib.plans import reports as R
from toolcrib.schemas import TOOLS

READ_ONLY = [R.tools_in_category, R.available_quantity, R.tool_status_view, R.search_tools_by_name,
             R.tool_status_board, R.category_status_page, R.route_by_category, R.near_duplicate_tool_names,
             R.category_utilization, R.low_stock_supplies, R.latest_event_per_tool, R.current_holders,
             R.tools_held_by_user, R.held_counts_per_user, R.custody_as_of, R.recent_activity_feed,
             R.recent_notes_per_log, R.top_borrowers, R.busiest_tools, R.daily_lending_counts,
             R.user_activity_summary, R.idle_tools, R.approx_distinct_borrowers, R.unrostered_borrowers,
             R.holderless_units, R.supply_reorder_by_location, R.holder_history, R.custody_intervals,
             R.non_holder_checkins, R.loan_duration_by_category]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY, ids=lambda f: f.__name__)
def test_report_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad
    assert "image_full" not in text and "image_thumb" not in text


def test_photo_coverage_reads_only_what_it_needs(spark, sf001):
    text = plan_text(R.photo_coverage_by_category(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("quantity" not in line and "name" not in line for line in schemas)


def test_photos_stay_where_they_are_read(spark, sf001):
    tools = spark.read.schema(TOOLS).parquet(f"{sf001}/tools.parquet")
    pairs = tools.where("id % 3 = 0").selectExpr("id AS tool_id", "X'01' AS image_full", "X'02' AS image_thumb",
                                                 "current_timestamp() AS modificationTime", "concat('/', id) AS path")
    for catalog in (changes.attach_photos(tools, pairs)[1], changes.clear_photos(tools, pairs.select("tool_id"))):
        # Only the few ids travel; photos are in no exchange and no sort.
        text = plan_text(catalog)
        moved = [part for part in text.split("\n\n") if re.match(r"\(\d+\) (Exchange|Sort)\b", part.strip())]
        assert "image_full" in text and not any("image_" in part for part in moved)
