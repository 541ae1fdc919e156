"""Ledger streams: current holders, hourly activity and the newest-100 feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.operators.activity import label_feed
from toolcrib.operators.custody import CHECK_IN, CHECK_OUT, latest_first
from toolcrib.schemas import LEDGER
from toolcrib.streaming import sinks


def read_ledger_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The ledger as a stream of parquet files (declared schema; new files are new rows)."""
    reader = spark.readStream.schema(LEDGER)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def holder_state(ledger_stream: DataFrame) -> DataFrame:
    """Per item, the latest (ts, id) row seen so far and the holder it implies.

    ``max`` over a struct ordered (ts, id, ...) is commutative and associative, so
    the answer does not depend on arrival order or batch split, and the state
    store keeps one small row per item.
    """
    rows = ledger_stream.where(F.col("tool_id").isNotNull() & F.col("ts").isNotNull())
    agg = rows.groupBy("tool_id").agg(F.max(F.struct("ts", "id", "action", "user_name")).alias("_m"))
    return agg.select("tool_id", F.when(F.col("_m.action") == CHECK_OUT, F.col("_m.user_name")).alias("holder"),
                      F.col("_m.ts").alias("last_ts"), F.col("_m.id").alias("last_id"))


def run_holder_stream(ledger_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Keep a keyed holder table current; each micro-batch upserts the items it changed."""
    q = (holder_state(ledger_stream).writeStream.outputMode("update")
         .foreachBatch(sinks.keyed_writer(table_path, ["tool_id"])).option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def hourly_counts(ledger_stream: DataFrame) -> DataFrame:
    """Check-outs, check-ins and other rows per UTC hour of event time.

    Without a watermark a row counts however late it comes. The state is one small row for each
    hour that has rows, some 9,000 a year, so it needs no expiry.
    """
    rows = ledger_stream.where(F.col("ts").isNotNull())
    agg = rows.groupBy(F.window("ts", "1 hour")).agg(
        F.count_if(F.col("action") == CHECK_OUT).alias("check_outs"),
        F.count_if(F.col("action") == CHECK_IN).alias("check_ins"),
        F.count_if(~F.coalesce(F.col("action").isin(CHECK_OUT, CHECK_IN), F.lit(False))).alias("other_rows"))
    return agg.select(F.col("window.start").alias("window_start"), "check_outs", "check_ins", "other_rows")


def run_hourly_stream(ledger_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Upsert hourly counts per micro-batch; every hour stays open."""
    q = (hourly_counts(ledger_stream).writeStream.outputMode("update")
         .foreachBatch(sinks.keyed_writer(table_path, ["window_start"])).option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def feed_refresher(table_path: str, limit: int = 100):
    """``foreachBatch`` function: new feed = newest ``limit`` of (previous feed + batch)."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = ["id", "tool_id", "user_name", "action", "ts"]
        candidates = batch.select(*cols).orderBy(*latest_first()).limit(limit)
        if batch_id > 0:
            candidates = candidates.unionByName(
                sinks.read_batches(spark, table_path, LEDGER, [batch_id - 1]).select(*cols))
        fresh = candidates.orderBy(*latest_first()).limit(limit)
        sinks.write_batch(fresh, table_path, batch_id)
    return refresh


def run_feed_stream(ledger_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    q = (ledger_stream.writeStream.foreachBatch(feed_refresher(table_path))
         .option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def current_feed(spark: SparkSession, table_path: str, tools: DataFrame) -> DataFrame:
    """The feed table's newest version, labelled with catalog names."""
    df = spark.read.parquet(table_path)
    last = df.agg(F.max(sinks.BATCH_COL)).first()[0]
    rows = df.where(F.col(sinks.BATCH_COL) == last).drop(sinks.BATCH_COL)
    return label_feed(rows, tools)
