"""Lending as a stream: clicks applied in order per item, with state that never expires.

Each micro-batch is folded with the same chunked, skew-safe fold as the batch job
(``toolcrib.operators.lending.fold_known``), so a hot item's clicks are split over
tasks and no item's clicks are ever gathered in one place. Re-delivered clicks are
dropped by id in Spark's own state store. Every other click gets an outcome: one that is
older than its item's newest ledger row, or than clicks applied in earlier batches, is
refused as ``late``.

Per-item state (units out, holder, newest time applied) lives in a keyed table: every
batch writes the items it touched under its batch id, and every ``COMPACT_EVERY`` batches
a full snapshot, so reading the latest state never scans more than a bounded stretch of
history. A loan has no deadline, so state never expires. Outputs are keyed by batch id:
a replayed batch rewrites exactly its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from toolcrib.operators.custody import current_holders
from toolcrib.operators.lending import fold_known, ledger_rows_for, unknown_outcomes
from toolcrib.schemas import LEDGER, OUTCOMES, REQUESTS
from toolcrib.streaming import sinks

REQ_COLS = ["id", "tool_id", "user_name", "action", "is_admin", "ts"]
STATE = "tool_id long, out int, holder string, newest timestamp"
#: Batches between full snapshots of the state table.
COMPACT_EVERY = 20


def read_request_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lending clicks as a stream of parquet files with the declared request schema."""
    reader = spark.readStream.schema(REQUESTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def item_seeds(tools: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per item id: stock (known items only), holder and newest ledger time.

    ``_known`` tells catalog items apart; ``_last`` (the newest dated ledger row)
    exists for any id with history, deleted items included.
    """
    stock = tools.select(F.col("id").alias("tool_id"), F.coalesce(F.col("quantity"), F.lit(0)).alias("_q"),
                         F.coalesce(F.col("current_out"), F.lit(0)).alias("_out0"), F.lit(True).alias("_known"))
    holders = current_holders(ledger).withColumnRenamed("holder", "_holder0")
    last = (ledger.where(F.col("tool_id").isNotNull() & F.col("ts").isNotNull())
                  .groupBy("tool_id").agg(F.max("ts").alias("_last")))
    return stock.join(holders, "tool_id", "left").join(last, "tool_id", "full")


def latest_state(spark: SparkSession, path: str, since: int, before: int) -> DataFrame:
    """Per item, the newest state row of the batches from ``since`` (a full snapshot) to ``before``."""
    rows = sinks.read_batches(spark, path, STATE, range(since, before))
    w = Window.partitionBy("tool_id").orderBy(F.col(sinks.BATCH_COL).desc())
    return (rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                .select("tool_id", "out", "holder", "newest"))


def batch_outcomes(clicks: DataFrame, seeds: DataFrame, prev: DataFrame, guarded: bool = True) -> DataFrame:
    """Outcomes of one micro-batch of clicks, continuing from the stored state."""
    state = prev.select("tool_id", F.struct("out", "holder").alias("_state"), "newest")
    j = clicks.join(seeds, "tool_id", "left").join(state, "tool_id", "left")
    late = F.coalesce(F.col("ts") <= F.col("_last"), F.lit(False)) | F.coalesce(F.col("ts") < F.col("newest"), F.lit(False))
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    has_state = F.col("_state").isNotNull()
    known = j.where(is_known).select(
        *REQ_COLS, "_q",
        F.when(has_state, F.col("_state.out")).otherwise(F.col("_out0")).alias("_out0"),
        F.when(has_state, F.col("_state.holder")).otherwise(F.col("_holder0")).alias("_holder0"),
        late.alias("_late"))
    return fold_known(known, guarded).unionByName(unknown_outcomes(j.where(~is_known), guarded, late))


def next_state(done: DataFrame, prev: DataFrame) -> DataFrame:
    """State rows of the catalog items a batch touched: counter and holder after it, newest time."""
    last = (done.where(F.col("out_after").isNotNull()).groupBy("tool_id")
                .agg(F.max(F.struct("ts", "id", "out_after", "holder_after")).alias("_m")))
    return last.join(prev.select("tool_id", "newest"), "tool_id", "left").select(
        "tool_id", F.col("_m.out_after").alias("out"), F.col("_m.holder_after").alias("holder"),
        F.greatest("newest", "_m.ts").alias("newest"))


def batch_writer(tools: DataFrame, ledger: DataFrame, state_path: str, outcomes_path: str, ledger_path: str,
                 guarded: bool = True):
    """``foreachBatch``: fold the batch, then write outcomes, ledger rows and state.

    The first batch also writes the items' seeds, which all later batches and restarts
    use. ``progress`` keeps the last ledger id given out and the batch of the last full
    snapshot, so no batch reads the history of the output tables.
    """
    progress = "last_id long, full_since long"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            item_seeds(tools, ledger).write.mode("overwrite").parquet(f"{state_path}/seeds")
            last_id, full_since = ledger.agg(F.max("id")).first()[0] or 0, 0
            prev = spark.createDataFrame([], STATE)
        else:
            last_id, full_since = sinks.read_batches(spark, f"{state_path}/progress", progress, [batch_id - 1]).select(
                "last_id", "full_since").first()
            prev = latest_state(spark, f"{state_path}/items", full_since, batch_id)
        # The batch is read once, as reading it also moves Spark's state of known ids on.
        sinks.write_batch(batch, f"{state_path}/clicks", batch_id)
        clicks = sinks.read_batches(spark, f"{state_path}/clicks", REQUESTS, [batch_id]).select(*REQ_COLS)
        seeds = spark.read.parquet(f"{state_path}/seeds")
        sinks.write_batch(batch_outcomes(clicks, seeds, prev, guarded), outcomes_path, batch_id)
        done = sinks.read_batches(spark, outcomes_path, OUTCOMES, [batch_id]).drop(sinks.BATCH_COL)
        sinks.write_batch(ledger_rows_for(done.where(F.col("outcome") == "ok"), last_id), ledger_path, batch_id)
        last_id = sinks.read_batches(spark, ledger_path, LEDGER, [batch_id]).agg(F.max("id")).first()[0] or last_id
        rows = next_state(done, prev)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            rows, full_since = prev.join(rows, "tool_id", "left_anti").unionByName(rows), batch_id
        sinks.write_batch(rows, f"{state_path}/items", batch_id)
        sinks.write_batch(spark.createDataFrame([(last_id, full_since)], progress), f"{state_path}/progress", batch_id)

    return write


def run_lending_stream(requests_stream: DataFrame, tools: DataFrame, ledger: DataFrame, outcomes_path: str,
                       ledger_path: str, checkpoint: str, available_now: bool = True, state_path: str | None = None):
    """Start the lending stream, or go on where ``checkpoint`` ends.

    The state of known ids grows with the clicks; on a cluster set
    ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
    """
    writer = batch_writer(tools, ledger, state_path or f"{checkpoint}-state", outcomes_path, ledger_path)
    q = (requests_stream.select(*REQ_COLS).dropDuplicates(["id"]).writeStream.foreachBatch(writer)
         .option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="30 seconds")
    return q.start()


def stream_outcomes(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """All outcomes written so far, one per click."""
    return sinks.read_all(spark, outcomes_path).select(*[f.name for f in OUTCOMES.fields])
