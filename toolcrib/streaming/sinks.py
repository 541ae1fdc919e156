"""Stream sinks that survive restarts: batch-keyed parquet tables.

Every micro-batch is written to its own ``_batch=<id>`` partition, an empty one too.
If a batch is replayed after a failure (same id, same rows) it overwrites its own
partition, so output is exactly once without a transaction log. Readers pick, per key, the row of the newest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StructType

BATCH_COL = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``_batch=batch_id`` of ``path``."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType | str, batches: Iterable[int]) -> DataFrame:
    """The rows of some batches, with their id in ``_batch``; other batches are not even listed."""
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{BATCH_COL}={b}" for b in batches])


def keyed_writer(path: str, keys: list[str], compact_every: int = 20) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` upsert into a keyed table of per-batch partitions.

    Each batch writes the rows of the keys it changed; every ``compact_every``
    batches it writes a full snapshot instead (previous latest rows plus this batch),
    marked ``_full``, so readers never scan more than a bounded run of batches.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        rows, full = df, False
        if batch_id > 0 and batch_id % compact_every == 0:
            before = read_latest(df.sparkSession, path, keys, before=batch_id)
            cond = None
            for k in keys:
                c = before[k].eqNullSafe(df[k])
                cond = c if cond is None else cond & c
            rows, full = before.join(df, cond, "left_anti").unionByName(df), True
        write_batch(rows.withColumn("_full", F.lit(full)), path, batch_id)
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Per key, the row written by the newest batch (an upsert table view).

    Reads from the newest full snapshot on, when the table has one.
    """
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    if "_full" in df.columns:
        last_full = df.where(F.col("_full")).agg(F.max(BATCH_COL)).first()[0]
        if last_full is not None:
            df = df.where(F.col(BATCH_COL) >= last_full)
        df = df.drop("_full")
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", BATCH_COL)


def read_all(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BATCH_COL)
