"""Lending: stock checks, check-out and check-in batches, and the ordered request fold.

Whether a click is accepted depends on the clicks before it (stock runs out, the
holder changes), so applying a batch is a fold per item in (ts, id) order. Simple
batches (only check-outs, only check-ins) need no fold and are pure joins and
rankings. The ledger replay needs no fold either: with a floor at zero it is
Lindley's recursion, ``out = s - least(0, running_min(s))`` for the running sum
``s`` of +1/-1 steps (D. V. Lindley, 1952).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from toolcrib.operators.custody import CHECK_IN, CHECK_OUT, current_holders, replay_order
from toolcrib.operators import fold_chunks
from toolcrib.operators.sequence import chunked, floored_final_count, floored_running_count, number_rows
from toolcrib.schemas import OUTCOMES
from toolcrib.session import ship_package

REQUEST_COLS = ["id", "tool_id", "user_name", "action", "is_admin", "ts"]
OUTCOME_COLS = REQUEST_COLS + ["outcome", "out_after", "holder_after"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests with re-delivered copies removed (rows sharing an id are exact copies)."""
    return requests.dropDuplicates(["id"])


def valid_action(col: Column | str = "action") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(CHECK_OUT, CHECK_IN), F.lit(False))


def _stock(tools: DataFrame) -> DataFrame:
    return tools.select(F.col("id").alias("_tid"),
                        F.coalesce(F.col("quantity"), F.lit(0)).alias("_q"),
                        F.coalesce(F.col("current_out"), F.lit(0)).alias("_out0"))


def stock_check(tools: DataFrame, requests: DataFrame) -> DataFrame:
    """(id, tool_id, status) judged against the stored snapshot alone, changing nothing."""
    reqs = distinct_requests(requests.select("id", "tool_id"))
    s = _stock(tools)
    j = reqs.join(s, reqs.tool_id == s._tid, "left")
    status = (F.when(F.col("_tid").isNull(), "unknown_item")
               .when(F.col("_q") - F.col("_out0") <= 0, "no_stock").otherwise("ok"))
    return j.select("id", "tool_id", status.alias("status"))


def allowed_actions(tools: DataFrame, ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Which buttons the item page enables for each distinct (tool_id, user_name, is_admin)."""
    asks = requests.where(F.col("tool_id").isNotNull()).select("tool_id", "user_name", "is_admin").dropDuplicates()
    s = _stock(tools)
    h = current_holders(ledger).withColumnRenamed("tool_id", "_htid")
    j = asks.join(s, asks.tool_id == s._tid, "left").join(h, F.col("tool_id") == F.col("_htid"), "left")
    known = F.col("_tid").isNotNull()
    is_holder = F.coalesce(F.col("user_name") == F.col("holder"), F.lit(False))
    admin = F.coalesce(F.col("is_admin"), F.lit(False))
    return j.select("tool_id", "user_name", "is_admin",
                    (known & (F.col("_q") - F.col("_out0") > 0)).alias("may_check_out"),
                    (known & (F.col("_out0") > 0) & (admin | is_holder)).alias("may_check_in"))


def check_out_batch(tools: DataFrame, requests: DataFrame) -> DataFrame:
    """(id, tool_id, outcome, out_after) for a batch of check-outs only.

    Request k of an item (in (ts, id) order) is accepted iff k <= free units, so the
    answer is a per-item ranking, computed skew-safely by ``number_rows``.
    """
    reqs = distinct_requests(requests.select(*REQUEST_COLS)).where(F.col("action") == CHECK_OUT)
    s = _stock(tools)
    j = reqs.join(s, reqs.tool_id == s._tid, "left")
    unknown = j.where(F.col("_tid").isNull()).select(
        "id", "tool_id", F.lit("unknown_item").alias("outcome"), F.lit(None).cast("int").alias("out_after"))
    known = number_rows(j.where(F.col("_tid").isNotNull()).select("id", "tool_id", "ts", "_q", "_out0"),
                        ["ts", "id"], keys=["tool_id"], name="_k")
    free = F.col("_q") - F.col("_out0")
    accepted_so_far = F.least(F.col("_k"), F.greatest(free, F.lit(0)).cast("long"))
    ranked = known.select("id", "tool_id",
                          F.when(F.col("_k") <= free, "ok").otherwise("no_stock").alias("outcome"),
                          (F.col("_out0") + accepted_so_far).cast("int").alias("out_after"))
    return ranked.unionByName(unknown)


def check_in_batch(tools: DataFrame, requests: DataFrame) -> DataFrame:
    """(tool_id, check_ins, out_before, out_after): returns lower counters, floored at 0."""
    reqs = (distinct_requests(requests.select("id", "tool_id", "action"))
            .where((F.col("action") == CHECK_IN) & F.col("tool_id").isNotNull()))
    counts = reqs.groupBy("tool_id").agg(F.count(F.lit(1)).alias("check_ins"))
    s = _stock(tools)
    j = counts.join(s, counts.tool_id == s._tid, "left")
    before = F.when(F.col("_tid").isNotNull(), F.col("_out0"))
    return j.select("tool_id", "check_ins", before.alias("out_before"),
                    F.when(before.isNotNull(), F.greatest(before - F.col("check_ins"), F.lit(0)))
                     .cast("int").alias("out_after"))


# ------------------------------------------------------------------ the ordered fold

def _fold(guarded: bool):
    """Step function over rows sorted by (tool_id, ts, id), state carried across batches.

    A new run starts at each change of (chunk, item); its start state is the chunk
    start computed for hot items (``_sout``, ``_sholder``) or else the item's seed.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = object()
        out, holder = 0, None
        for pdf in batches:
            n = len(pdf)
            tool = pdf["tool_id"].tolist()
            chunk = pdf["_pid"].tolist() if "_pid" in pdf else [0] * n
            action = pdf["action"].tolist()
            user = pdf["user_name"].tolist()
            admin = pdf["is_admin"].tolist()
            q = pdf["_q"].tolist()
            out0 = pdf["_out0"].tolist()
            holder0 = pdf["_holder0"].tolist()
            sout = pdf["_sout"].tolist() if "_sout" in pdf else [None] * n
            sholder = pdf["_sholder"].tolist() if "_sholder" in pdf else [None] * n
            late = pdf["_late"].tolist() if "_late" in pdf else [False] * n
            outcome, out_after, holder_after = [None] * n, [0] * n, [None] * n
            for i in range(n):
                if (tool[i], chunk[i]) != cur:
                    cur = (tool[i], chunk[i])
                    if sout[i] is not None and sout[i] == sout[i]:
                        out, holder = int(sout[i]), sholder[i] if isinstance(sholder[i], str) else None
                    else:
                        out, holder = int(out0[i]), holder0[i] if isinstance(holder0[i], str) else None
                a = action[i]
                if late[i] is True:
                    res = "late"
                elif a == CHECK_OUT:
                    if out >= q[i]:
                        res = "no_stock"
                    else:
                        res, out, holder = "ok", out + 1, user[i]
                elif a == CHECK_IN:
                    if not guarded:
                        res, out, holder = "ok", max(out - 1, 0), None
                    elif out <= 0:
                        res = "nothing_out"
                    elif admin[i] is True or (user[i] is not None and user[i] == holder):
                        res, out, holder = "ok", out - 1, None
                    else:
                        res = "not_holder"
                else:
                    res = "invalid_action"
                outcome[i], out_after[i], holder_after[i] = res, out, holder
            yield pd.DataFrame({
                "id": pdf["id"], "tool_id": pdf["tool_id"], "user_name": pdf["user_name"],
                "action": pdf["action"], "is_admin": pdf["is_admin"], "ts": pdf["ts"],
                "outcome": outcome, "out_after": pd.array(out_after, dtype="Int32"),
                "holder_after": holder_after})

    return run


def fold_known(known: DataFrame, guarded: bool) -> DataFrame:
    """Fold clicks of catalog items in (ts, id) order; returns outcome rows.

    ``known`` holds the request columns plus the item's stock ``_q``, the state
    to start from (``_out0``, ``_holder0``) and ``_late`` (refused, state unchanged).
    Rows are range-partitioned on (tool_id, ts, id), so a hot item's clicks are split
    into chunks over many tasks; the chunks' start states come from ``fold_chunks``
    (exact), and each chunk is folded by a pandas step function that streams Arrow
    batches.
    """
    ship_package(known.sparkSession)
    tagged = chunked(known, ["ts", "id"], ["tool_id"])
    # Items spanning several chunks: at most one per chunk boundary, so bounded by the
    # partition count and safe to broadcast; so is one start row per (chunk, item).
    hot = (tagged.groupBy("tool_id").agg(F.countDistinct("_pid").alias("_n"))
                 .where(F.col("_n") > 1).select("tool_id"))
    summaries = (tagged.join(F.broadcast(hot), "tool_id", "left_semi")
                       .mapInPandas(fold_chunks.chunk_summaries(guarded), fold_chunks.SUMMARY))
    starts = (summaries.repartition("tool_id").sortWithinPartitions("tool_id", "_pid")
                       .mapInPandas(fold_chunks.compose_starts, fold_chunks.STARTS))
    rows = tagged.join(F.broadcast(starts), ["tool_id", "_pid"], "left")
    return rows.mapInPandas(_fold(guarded), OUTCOMES)


def unknown_outcomes(rows: DataFrame, guarded: bool, late: Column | None = None) -> DataFrame:
    """Outcomes of clicks for ids not in the catalog: no state, decided by expressions."""
    check_in = F.lit("unknown_item") if guarded else F.lit("ok")
    outcome = (F.when(~valid_action(), "invalid_action").when(F.col("action") == CHECK_OUT, "unknown_item")
                .otherwise(check_in))
    if late is not None:
        outcome = F.when(late, "late").otherwise(outcome)
    return rows.select(*REQUEST_COLS, outcome.alias("outcome"), F.lit(None).cast("int").alias("out_after"),
                       F.lit(None).cast("string").alias("holder_after"))


def apply_requests(tools: DataFrame, ledger: DataFrame, requests: DataFrame, guarded: bool = True) -> DataFrame:
    """Apply interleaved check-outs and check-ins in (ts, id) order; one outcome per request.

    Requests for unknown items never touch state and are decided by expressions;
    catalog items are folded by ``fold_known`` from the stored counter and the
    holder of their latest ledger row.
    """
    reqs = distinct_requests(requests.select(*REQUEST_COLS))
    s = _stock(tools)
    j = reqs.join(s, reqs.tool_id == s._tid, "left")
    unknown = unknown_outcomes(j.where(F.col("_tid").isNull()), guarded)
    h = current_holders(ledger).select(F.col("tool_id").alias("_htid"), F.col("holder").alias("_holder0"))
    known = (j.where(F.col("_tid").isNotNull())
              .join(h, F.col("tool_id") == F.col("_htid"), "left")
              .select(*REQUEST_COLS, "_q", "_out0", "_holder0", F.lit(False).alias("_late")))
    return fold_known(known, guarded).unionByName(unknown)


def final_counters(outcomes: DataFrame) -> DataFrame:
    """(tool_id, out_after, holder_after) of each known item's last request."""
    w = Window.partitionBy("tool_id").orderBy(F.col("ts").desc(), F.col("id").desc())
    return (outcomes.where(F.col("out_after").isNotNull())
                    .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                    .select("tool_id", "out_after", "holder_after"))


def with_new_counters(tools: DataFrame, counters: DataFrame, column: str = "out_after") -> DataFrame:
    """The catalog with ``current_out`` replaced for the items in ``counters``."""
    c = counters.select(F.col("tool_id").alias("_ctid"), F.col(column).alias("_new_out"))
    j = tools.join(c, tools.id == c._ctid, "left")
    return j.select(*[F.coalesce(F.col("_new_out").cast("int"), F.col("current_out")).alias("current_out")
                      if col == "current_out" else F.col(col) for col in tools.columns])


def ledger_rows_for(accepted: DataFrame, start_id: int) -> DataFrame:
    """New ledger rows for accepted requests, ids ``start_id + 1, ...`` in (ts, id) order."""
    numbered = number_rows(accepted.select("id", "tool_id", "user_name", "action", "ts"),
                           ["ts", "id"], name="_new_id", start=start_id)
    return numbered.select(F.col("_new_id").alias("id"), "tool_id", "user_name", "action", "ts")


# ------------------------------------------------------------------ ledger replay

def step_of(col: Column | str = "action") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == CHECK_OUT, 1).when(c == CHECK_IN, -1).otherwise(0)


def outstanding_from_ledger(ledger: DataFrame) -> DataFrame:
    """(id, tool_id, out_after): the units-out counter after every ledger row.

    Replay order is ts ascending with NULL ts last, then id; the counter is the
    skew-safe floored running count, so a hot item is split across tasks.
    """
    steps = ledger.where(F.col("tool_id").isNotNull()).select("id", "tool_id", "ts", step_of().alias("_d"))
    return floored_running_count(steps, "tool_id", replay_order(), "_d").select("id", "tool_id", "out_after")


def replayed_counters(ledger: DataFrame) -> DataFrame:
    """(tool_id, ledger_out): each item's counter after its whole history.

    Only per-chunk totals and lowest running sums leave the tasks, so the final
    value of an item costs a small aggregate however long its history is.
    """
    steps = ledger.where(F.col("tool_id").isNotNull()).select("id", "tool_id", "ts", step_of().alias("_d"))
    return floored_final_count(steps, "tool_id", replay_order(), "_d", name="ledger_out")


def counter_drift(tools: DataFrame, ledger: DataFrame) -> DataFrame:
    """Items whose stored counter differs from the counter replayed from the ledger."""
    r = replayed_counters(ledger)
    items = tools.select("id", "name", F.coalesce(F.col("current_out"), F.lit(0)).alias("stored_out"))
    j = items.join(r, items.id == r.tool_id, "left")
    ledger_out = F.coalesce(F.col("ledger_out"), F.lit(0)).cast("long")
    return (j.select("id", "name", "stored_out", ledger_out.alias("ledger_out"))
             .withColumn("drift", F.col("stored_out").cast("long") - F.col("ledger_out"))
             .where(F.col("drift") != 0))


def late_requests(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests stamped at or before their item's latest dated ledger row."""
    last = (ledger.where(F.col("tool_id").isNotNull() & F.col("ts").isNotNull())
                  .groupBy("tool_id").agg(F.max("ts").alias("ledger_last_ts")))
    reqs = distinct_requests(requests.select("id", "tool_id", "ts")).where(F.col("tool_id").isNotNull())
    return (reqs.join(last, "tool_id").where(F.col("ts") <= F.col("ledger_last_ts"))
                .select("id", "tool_id", "ts", "ledger_last_ts"))
