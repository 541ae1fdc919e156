"""Lending jobs: apply request batches, write the new snapshots, report on counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.operators import lending
from toolcrib.operators.custody import CHECK_IN
from toolcrib.schemas import ITEM_COLS, OUTCOMES
from toolcrib.session import run_dir
from toolcrib.sources.tables import Tables, write_catalog, write_snapshot

LEDGER_COLS = ["id", "tool_id", "user_name", "action", "ts"]


def _max_id(df: DataFrame) -> int:
    """The largest id of a table: one scalar through the driver."""
    return df.agg(F.max("id")).first()[0] or 0


def run_request_batch(spark: SparkSession, base_dir: str, out_dir: str, guarded: bool) -> dict[str, str]:
    """Apply the request batch and write outcomes, the new catalog and the ledger increment.

    The outcomes table is written first and everything else is derived from it, so
    the counters and the appended ledger rows can never disagree, even if a task is
    retried. No input path is overwritten: each output goes under ``out_dir``.
    """
    t = Tables(spark, base_dir)
    ledger = t("ledger", LEDGER_COLS)
    outcomes = lending.apply_requests(t("tools", ["id", "quantity", "current_out"]), ledger,
                                      t("requests"), guarded=guarded)
    paths = {"outcomes": f"{out_dir}/outcomes", "tools": f"{out_dir}/tools",
             "ledger_increment": f"{out_dir}/ledger_increment"}
    write_snapshot(outcomes, paths["outcomes"])
    done = spark.read.schema(OUTCOMES).parquet(paths["outcomes"])
    write_catalog(lending.with_new_counters(t("tools", ITEM_COLS), lending.final_counters(done)), t("tools"), out_dir)
    accepted = done.where(F.col("outcome") == "ok")
    write_snapshot(lending.ledger_rows_for(accepted, _max_id(ledger)), paths["ledger_increment"], mode="append")
    return paths


def apply_lending_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply clicks in order with the holder-or-admin rule; returns one outcome per request."""
    paths = run_request_batch(spark, base_dir, run_dir(spark, "lending-batch"), guarded=True)
    return spark.read.schema(OUTCOMES).parquet(paths["outcomes"])


def apply_requests_unguarded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply clicks in order as the bare helpers do (any check-in is accepted)."""
    paths = run_request_batch(spark, base_dir, run_dir(spark, "lending-unguarded"), guarded=False)
    return spark.read.schema(OUTCOMES).parquet(paths["outcomes"])


def check_out_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lend one unit per check-out while stock lasts; write new counters and ledger rows."""
    t = Tables(spark, base_dir)
    out_dir = run_dir(spark, "check-out-batch")
    result = lending.check_out_batch(t("tools", ["id", "quantity", "current_out"]), t("requests"))
    write_snapshot(result, f"{out_dir}/outcomes")
    done = spark.read.parquet(f"{out_dir}/outcomes")
    raised = done.where(F.col("out_after").isNotNull()).groupBy("tool_id").agg(F.max("out_after").alias("out_after"))
    write_catalog(lending.with_new_counters(t("tools", ITEM_COLS), raised), t("tools"), out_dir)
    ok = (done.where(F.col("outcome") == "ok").select("id")
              .join(lending.distinct_requests(t("requests")), "id"))
    ledger = t("ledger", LEDGER_COLS)
    write_snapshot(lending.ledger_rows_for(ok, _max_id(ledger)), f"{out_dir}/ledger_increment", mode="append")
    return done.select("id", "tool_id", "outcome", "out_after")


def check_in_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return units for every check-in; write new counters and log every check-in."""
    t = Tables(spark, base_dir)
    out_dir = run_dir(spark, "check-in-batch")
    result = lending.check_in_batch(t("tools", ["id", "quantity", "current_out"]), t("requests"))
    write_snapshot(result, f"{out_dir}/counts")
    done = spark.read.parquet(f"{out_dir}/counts")
    changed = done.where(F.col("out_after").isNotNull())
    write_catalog(lending.with_new_counters(t("tools", ITEM_COLS), changed), t("tools"), out_dir)
    logged = (lending.distinct_requests(t("requests"))
              .where((F.col("action") == CHECK_IN) & F.col("tool_id").isNotNull()))
    ledger = t("ledger", LEDGER_COLS)
    write_snapshot(lending.ledger_rows_for(logged, _max_id(ledger)), f"{out_dir}/ledger_increment", mode="append")
    return done


def stock_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every request, whether its item could be lent from the stored snapshot."""
    t = Tables(spark, base_dir)
    return lending.stock_check(t("tools", ["id", "quantity", "current_out"]), t("requests", ["id", "tool_id"]))


def allowed_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which buttons each requesting user would see enabled on each item."""
    t = Tables(spark, base_dir)
    return lending.allowed_actions(t("tools", ["id", "quantity", "current_out"]), t("ledger", LEDGER_COLS),
                                   t("requests", ["tool_id", "user_name", "is_admin"]))


def outstanding_from_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The units-out counter after every ledger row."""
    return lending.outstanding_from_ledger(Tables(spark, base_dir)("ledger", LEDGER_COLS))


def counter_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose stored counter disagrees with their replayed ledger."""
    t = Tables(spark, base_dir)
    return lending.counter_drift(t("tools", ["id", "name", "current_out"]), t("ledger", LEDGER_COLS))


def late_requests_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests older than their item's latest ledger event."""
    t = Tables(spark, base_dir)
    return lending.late_requests(t("ledger", ["tool_id", "ts"]), t("requests", ["id", "tool_id", "ts"]))


# ------------------------------------------------------------------ oracle SQL

STOCK_CHECK_SQL = """
SELECT r.id, r.tool_id,
       CASE WHEN t.id IS NULL THEN 'unknown_item'
            WHEN coalesce(t.quantity, 0) - coalesce(t.current_out, 0) <= 0 THEN 'no_stock' ELSE 'ok' END AS status
FROM (SELECT DISTINCT id, tool_id FROM requests) r LEFT JOIN tools t ON t.id = r.tool_id"""

_HOLDER_SQL = """
SELECT tool_id, CASE WHEN action = 'check_out' THEN user_name END AS holder FROM ledger
WHERE tool_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tool_id ORDER BY ts DESC NULLS FIRST, id DESC) = 1"""

ALLOWED_ACTIONS_SQL = f"""
WITH a AS (SELECT DISTINCT tool_id, user_name, is_admin FROM requests WHERE tool_id IS NOT NULL),
h AS ({_HOLDER_SQL})
SELECT a.tool_id, a.user_name, a.is_admin,
       t.id IS NOT NULL AND coalesce(t.quantity, 0) - coalesce(t.current_out, 0) > 0 AS may_check_out,
       t.id IS NOT NULL AND coalesce(t.current_out, 0) > 0
         AND (coalesce(a.is_admin, false) OR coalesce(a.user_name = h.holder, false)) AS may_check_in
FROM a LEFT JOIN tools t ON t.id = a.tool_id LEFT JOIN h ON h.tool_id = a.tool_id"""

CHECK_OUT_BATCH_SQL = """
WITH r AS (SELECT DISTINCT id, tool_id, ts FROM requests WHERE action = 'check_out'),
k AS (SELECT r.id, r.tool_id, t.id IS NOT NULL AS known,
             coalesce(t.quantity, 0) AS q, coalesce(t.current_out, 0) AS o,
             row_number() OVER (PARTITION BY r.tool_id ORDER BY r.ts, r.id) AS k
      FROM r LEFT JOIN tools t ON t.id = r.tool_id)
SELECT id, tool_id,
       CASE WHEN NOT known THEN 'unknown_item' WHEN k <= q - o THEN 'ok' ELSE 'no_stock' END AS outcome,
       CASE WHEN known THEN CAST(o + least(k, greatest(q - o, 0)) AS INTEGER) END AS out_after
FROM k"""

CHECK_IN_BATCH_SQL = """
WITH c AS (SELECT tool_id, count(*) AS check_ins
           FROM (SELECT DISTINCT id, tool_id FROM requests WHERE action = 'check_in' AND tool_id IS NOT NULL)
           GROUP BY tool_id)
SELECT c.tool_id, c.check_ins,
       CASE WHEN t.id IS NOT NULL THEN coalesce(t.current_out, 0) END AS out_before,
       CASE WHEN t.id IS NOT NULL THEN CAST(greatest(coalesce(t.current_out, 0) - c.check_ins, 0) AS INTEGER) END
         AS out_after
FROM c LEFT JOIN tools t ON t.id = c.tool_id"""

# The fold as a recursive query: step n of an item applies its n-th request (in ts, id order).
_FOLD_SQL = """
WITH RECURSIVE
req AS (SELECT DISTINCT id, tool_id, user_name, action, is_admin, ts FROM requests),
h AS ({holder}),
lt AS (SELECT tool_id, max(ts) AS last_ts FROM ledger WHERE tool_id IS NOT NULL AND ts IS NOT NULL GROUP BY tool_id),
k AS (SELECT r.*, coalesce(t.quantity, 0) AS q, coalesce(t.current_out, 0) AS out0, h.holder AS holder0,
             {late} AS late,
             row_number() OVER (PARTITION BY r.tool_id ORDER BY r.ts, r.id) AS rn
      FROM req r JOIN tools t ON t.id = r.tool_id LEFT JOIN h ON h.tool_id = r.tool_id
      LEFT JOIN lt ON lt.tool_id = r.tool_id),
f(tool_id, rn, id, outcome, out_after, holder_after) AS (
  SELECT tool_id, 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), out0, holder0 FROM k WHERE rn = 1
  UNION ALL
  SELECT tool_id, rn, id, outcome,
         CASE WHEN outcome = 'ok' AND action = 'check_out' THEN prev_out + 1
              WHEN outcome = 'ok' AND action = 'check_in' THEN greatest(prev_out - 1, 0)
              ELSE prev_out END,
         CASE WHEN outcome = 'ok' AND action = 'check_out' THEN user_name
              WHEN outcome = 'ok' AND action = 'check_in' THEN NULL
              ELSE prev_holder END
  FROM (SELECT k.*, f.out_after AS prev_out, f.holder_after AS prev_holder,
               CASE WHEN k.late THEN 'late'
                    WHEN NOT coalesce(k.action IN ('check_out', 'check_in'), false) THEN 'invalid_action'
                    WHEN k.action = 'check_out' THEN CASE WHEN f.out_after >= k.q THEN 'no_stock' ELSE 'ok' END
                    {check_in}
               END AS outcome
        FROM f JOIN k ON k.tool_id = f.tool_id AND k.rn = f.rn + 1))
SELECT k.id, k.tool_id, k.user_name, k.action, k.is_admin, k.ts, f.outcome,
       CAST(f.out_after AS INTEGER) AS out_after, f.holder_after
FROM f JOIN k ON k.tool_id = f.tool_id AND k.rn = f.rn
UNION ALL
SELECT r.id, r.tool_id, r.user_name, r.action, r.is_admin, r.ts,
       CASE WHEN {late} THEN 'late'
            WHEN NOT coalesce(r.action IN ('check_out', 'check_in'), false) THEN 'invalid_action'
            WHEN r.action = 'check_out' THEN 'unknown_item' ELSE '{unknown_check_in}' END,
       CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
FROM req r LEFT JOIN lt ON lt.tool_id = r.tool_id WHERE r.tool_id IS NULL OR r.tool_id NOT IN (SELECT id FROM tools WHERE id IS NOT NULL)"""

_GUARDED_CHECK_IN = """WHEN f.out_after <= 0 THEN 'nothing_out'
                    WHEN coalesce(k.is_admin, false) OR coalesce(k.user_name = f.holder_after, false) THEN 'ok'
                    ELSE 'not_holder'"""
#: Requests at or before their item's newest dated ledger row, which a stream refuses.
_LATE = "coalesce(r.ts <= lt.last_ts, false)"

APPLY_LENDING_BATCH_SQL = _FOLD_SQL.format(
    holder=_HOLDER_SQL, unknown_check_in="unknown_item", late="false",
    check_in="""WHEN f.out_after <= 0 THEN 'nothing_out'
                    WHEN coalesce(k.is_admin, false) OR coalesce(k.user_name = f.holder_after, false) THEN 'ok'
                    ELSE 'not_holder'""")

APPLY_REQUESTS_UNGUARDED_SQL = _FOLD_SQL.format(
    holder=_HOLDER_SQL, unknown_check_in="ok", check_in="ELSE 'ok'", late="false")

LENDING_REQUEST_STREAM_SQL = _FOLD_SQL.format(
    holder=_HOLDER_SQL, unknown_check_in="unknown_item", check_in=_GUARDED_CHECK_IN, late=_LATE)

OUTSTANDING_FROM_LEDGER_SQL = """
WITH RECURSIVE
k AS (SELECT id, tool_id, action,
             row_number() OVER (PARTITION BY tool_id ORDER BY ts ASC NULLS LAST, id) AS rn
      FROM ledger WHERE tool_id IS NOT NULL),
f(tool_id, rn, id, out_after) AS (
  SELECT tool_id, 0, CAST(NULL AS BIGINT), CAST(0 AS BIGINT) FROM k WHERE rn = 1
  UNION ALL
  SELECT k.tool_id, k.rn, k.id,
         CASE k.action WHEN 'check_out' THEN f.out_after + 1
                       WHEN 'check_in' THEN greatest(f.out_after - 1, 0) ELSE f.out_after END
  FROM f JOIN k ON k.tool_id = f.tool_id AND k.rn = f.rn + 1)
SELECT id, tool_id, out_after FROM f WHERE rn > 0"""

COUNTER_DRIFT_REPORT_SQL = f"""
WITH o AS ({OUTSTANDING_FROM_LEDGER_SQL.replace('WITH RECURSIVE', 'WITH RECURSIVE', 1)}),
last AS (SELECT o.tool_id, o.out_after FROM o JOIN ledger l ON l.id = o.id
         QUALIFY row_number() OVER (PARTITION BY o.tool_id ORDER BY l.ts DESC NULLS FIRST, l.id DESC) = 1)
SELECT t.id, t.name, coalesce(t.current_out, 0) AS stored_out, coalesce(last.out_after, 0) AS ledger_out,
       coalesce(t.current_out, 0) - coalesce(last.out_after, 0) AS drift
FROM tools t LEFT JOIN last ON last.tool_id = t.id
WHERE coalesce(t.current_out, 0) <> coalesce(last.out_after, 0)"""

LATE_REQUESTS_REPORT_SQL = """
WITH last AS (SELECT tool_id, max(ts) AS ledger_last_ts FROM ledger
              WHERE tool_id IS NOT NULL AND ts IS NOT NULL GROUP BY tool_id)
SELECT r.id, r.tool_id, r.ts, last.ledger_last_ts
FROM (SELECT DISTINCT id, tool_id, ts FROM requests) r JOIN last ON last.tool_id = r.tool_id
WHERE r.ts <= last.ledger_last_ts"""
