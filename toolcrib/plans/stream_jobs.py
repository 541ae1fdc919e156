"""Streaming jobs run to completion over the files present (``availableNow``).

In production the same functions run with a processing-time trigger against a
landing folder; here each job drains what is there, then reads its sink back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toolcrib.session import run_dir
from toolcrib.sources.tables import Tables, stream_path
from toolcrib.streaming import ledger_streams, lending_stream, sinks

LEDGER_COLS = ["id", "tool_id", "user_name", "action", "ts"]


def current_holder_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep a keyed table of current holders up to date from the ledger stream."""
    out = run_dir(spark, "holder-stream")
    stream = ledger_streams.read_ledger_stream(spark, stream_path(base_dir, "ledger"))
    ledger_streams.run_holder_stream(stream, f"{out}/holders", f"{out}/checkpoint").awaitTermination()
    return sinks.read_latest(spark, f"{out}/holders", ["tool_id"]).select("tool_id", "holder", "last_ts", "last_id")


def hourly_activity_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly check-out/check-in counts over the ledger stream, late rows included."""
    out = run_dir(spark, "hourly-stream")
    stream = ledger_streams.read_ledger_stream(spark, stream_path(base_dir, "ledger"))
    ledger_streams.run_hourly_stream(stream, f"{out}/hourly", f"{out}/checkpoint").awaitTermination()
    return sinks.read_latest(spark, f"{out}/hourly", ["window_start"]).select(
        "window_start", "check_outs", "check_ins", "other_rows")


def activity_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest-100 feed, refreshed every micro-batch of the ledger stream."""
    out = run_dir(spark, "feed-stream")
    stream = ledger_streams.read_ledger_stream(spark, stream_path(base_dir, "ledger"))
    ledger_streams.run_feed_stream(stream, f"{out}/feed", f"{out}/checkpoint").awaitTermination()
    return ledger_streams.current_feed(spark, f"{out}/feed", Tables(spark, base_dir)("tools", ["id", "name"]))


def lending_request_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply lending clicks from a stream with the holder-or-admin rule and late refusal."""
    t = Tables(spark, base_dir)
    out = run_dir(spark, "lending-stream")
    stream = lending_stream.read_request_stream(spark, stream_path(base_dir, "requests"))
    lending_stream.run_lending_stream(stream, t("tools", ["id", "quantity", "current_out"]), t("ledger", LEDGER_COLS),
                                      f"{out}/outcomes", f"{out}/ledger", f"{out}/checkpoint").awaitTermination()
    return lending_stream.stream_outcomes(spark, f"{out}/outcomes")


# ------------------------------------------------------------------ oracle SQL

CURRENT_HOLDER_STREAM_SQL = """
SELECT tool_id, CASE WHEN action = 'check_out' THEN user_name END AS holder, ts AS last_ts, id AS last_id
FROM ledger WHERE tool_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tool_id ORDER BY ts DESC, id DESC) = 1"""

HOURLY_ACTIVITY_STREAM_SQL = """
SELECT date_trunc('hour', ts) AS window_start,
       count(*) FILTER (WHERE action = 'check_out') AS check_outs,
       count(*) FILTER (WHERE action = 'check_in') AS check_ins,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('check_out', 'check_in')) AS other_rows
FROM ledger WHERE ts IS NOT NULL GROUP BY 1"""
