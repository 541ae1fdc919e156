"""Sharing the history with outside analysts: copies without names, and the map back, kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.operators import privacy
from toolcrib.operators.lending import distinct_requests
from toolcrib.session import run_dir
from toolcrib.sources.tables import Tables, write_snapshot

COLUMNS = {"source": "string", "id": "long", "tool_id": "long", "person": "string", "action": "string", "entry": "string",
           "ts": "timestamp"}


def run_sharing(spark: SparkSession, base_dir: str, out_dir: str, map_dir: str) -> DataFrame:
    """Write the copies to ``out_dir`` and the map from names to pseudonyms to ``map_dir``; returns the copies."""
    t = Tables(spark, base_dir)
    tables = {"ledger": t("ledger"), "requests": distinct_requests(t("requests")), "notes": t("notes")}
    write_snapshot(privacy.pseudonyms(*tables.values()), f"{map_dir}/pseudonyms")
    known = spark.read.parquet(f"{map_dir}/pseudonyms")
    names = known.select("user_name").unionByName(
        t("users", ["name"]).select(F.col("name").alias("user_name")).where("name NOT IN ('', 'Guest')"))
    tables["notes"] = privacy.without_names(tables["notes"], names)
    for name, rows in tables.items():
        copy = privacy.with_person(rows, known).withColumn("source", F.lit(name))
        write_snapshot(copy.select(*[(F.col(c) if c in copy.columns else F.lit(None)).cast(kind).alias(c)
                                     for c, kind in COLUMNS.items()]), out_dir, mode="append")
    return spark.read.parquet(out_dir)


def share_history_without_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger, lending clicks and notes without anybody's name."""
    out = run_dir(spark, "share-history")
    return run_sharing(spark, base_dir, f"{out}-copies", f"{out}-map")
