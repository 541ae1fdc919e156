"""A global shuffle of records into shards, in two passes that need little memory.

The first pass scatters records uniformly into buckets of a size that fits in memory, by a
seeded hash of each record's place in the input. The second shuffles each bucket (Spark's
``shuffle`` of an array is a Fisher-Yates shuffle) and writes it. The buckets one after
another are the new order; shards are equal runs of it, so their row counts differ by one at
most. The place rather than a key is hashed, so that repeated keys and repeated rows spread
as evenly as any others. Buckets keep their size however large the input is. Every task gets a
table of where they start; beyond ``MOST_STARTS`` buckets, several that follow each other share a row.

Defined results: null values are shuffled like others. Shards without records are absent, as
in an empty table. A record gets into the same bucket again for the same seed and the same input
files; its place in the bucket also depends on the order in which Spark delivers the records.
Columns of the input named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcrib.session import run_dir

BUCKET_BYTES = 16 << 20
MOST_STARTS = 1_000_000


def record_size(text: str = "text"):
    """Bytes of a record: those of its text and 16 for the rest."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 16


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, text: str = "text",
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the place in the shard (from 0, without gaps)."""
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(record_size(text))).first()[0] or 0
    buckets = max(total // bucket_bytes + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    place = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    in_run = -(-buckets // MOST_STARTS)
    scattered = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
                             F.pmod(place, F.lit(buckets)).alias("bucket"))
                 .withColumn("run", F.expr(f"bucket div {in_run}")).repartition("run"))
    shuffled = (scattered.groupBy("run", "bucket").agg(F.collect_list("record").alias("records"))
                .select("run", "bucket", F.shuffle("records", F.lit(seed)).alias("records")))
    ahead = F.lit(0)
    if in_run > 1:
        earlier = Window.partitionBy("run").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        ahead = F.coalesce(F.sum(F.size("records")).over(earlier), F.lit(0))
    shuffled = (shuffled.select("run", ahead.cast("long").alias("ahead"), "records")
                .select("run", "ahead", F.posexplode("records").alias("at", "record"))
                .select("run", (F.col("ahead") + F.col("at")).alias("at"), "record"))
    path = run_dir(spark, "shuffled-buckets")
    shuffled.write.parquet(path)
    written = spark.read.schema(shuffled.schema).parquet(path)
    sizes = written.groupBy("run").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = sizes.select("run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
                          F.sum("rows").over(whole).alias("total"))
    low, larger = F.expr(f"total div {shards}"), F.expr(f"total % {shards}")
    position = F.col("start") + F.col("at")
    placed = written.join(F.broadcast(starts), "run").select(
        "record.*", position.alias("_position"), low.alias("_low"), larger.alias("_larger"))
    # The first shards hold one record more where the total can't be divided evenly.
    in_larger = F.col("_position") < F.col("_larger") * (F.col("_low") + 1)
    rest = F.col("_position") - F.col("_larger") * (F.col("_low") + 1)
    shard = F.when(in_larger, F.expr("_position div (_low + 1)")).otherwise(
        F.col("_larger") + F.floor(rest / F.greatest(F.col("_low"), F.lit(1))))
    slot = F.when(in_larger, F.expr("_position % (_low + 1)")).otherwise(rest % F.greatest(F.col("_low"), F.lit(1)))
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns], shard.cast("int").alias("shard"),
                         slot.cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard into its folder ``shard=N``, in the order of its slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size and checksum, for 40 shards."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return shuffle_into_shards(docs, 40).select(
        "doc_id", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
