"""Archiving the ledger: the archive, the shorter ledger and the opening balances between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from toolcrib.operators.archive import is_archived, opening_balances
from toolcrib.plans.lending_jobs import LEDGER_COLS
from toolcrib.session import run_dir
from toolcrib.sources.tables import Tables, write_snapshot

#: Rows before this instant are archived.
CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def run_archive(spark: SparkSession, base_dir: str, out_dir: str, cutoff: dt.datetime = CUTOFF) -> dict[str, str]:
    """Write ``archive``, ``ledger`` and ``opening_balances`` under ``out_dir``; returns their paths."""
    ledger = Tables(spark, base_dir)("ledger", LEDGER_COLS)
    tables = {"archive": ledger.where(is_archived(cutoff)), "ledger": ledger.where(~is_archived(cutoff)),
              "opening_balances": opening_balances(ledger, cutoff)}
    return {name: write_snapshot(table, f"{out_dir}/{name}") for name, table in tables.items()}


def archive_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move old ledger rows to an archive; returns each item's opening balance."""
    return spark.read.parquet(run_archive(spark, base_dir, run_dir(spark, "archive-ledger"))["opening_balances"])


ARCHIVE_LEDGER_SQL = """
WITH RECURSIVE
old AS (SELECT *, row_number() OVER (PARTITION BY tool_id ORDER BY ts, id) AS rn FROM ledger
        WHERE tool_id IS NOT NULL AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
f(tool_id, rn, units, holder) AS (
  SELECT tool_id, 0, CAST(0 AS BIGINT), CAST(NULL AS VARCHAR) FROM old WHERE rn = 1
  UNION ALL
  SELECT old.tool_id, old.rn,
         CASE old.action WHEN 'check_out' THEN f.units + 1
                         WHEN 'check_in' THEN greatest(f.units - 1, 0) ELSE f.units END,
         CASE WHEN old.action = 'check_out' THEN old.user_name END
  FROM f JOIN old ON old.tool_id = f.tool_id AND old.rn = f.rn + 1),
opening AS (SELECT tool_id, arg_max(units, rn) AS units, max(rn) AS last_rn FROM f GROUP BY tool_id)
SELECT l.tool_id, count(*) FILTER (l.ts < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS archived_rows,
       count(*) FILTER (l.ts IS NULL OR l.ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS kept_rows,
       coalesce(any_value(o.units), 0) AS opening_out, any_value(f.holder) AS opening_holder
FROM ledger l LEFT JOIN opening o ON o.tool_id = l.tool_id LEFT JOIN f ON f.tool_id = o.tool_id AND f.rn = o.last_rn
WHERE l.tool_id IS NOT NULL GROUP BY l.tool_id"""
