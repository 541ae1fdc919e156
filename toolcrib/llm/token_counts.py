"""Exact token counts for every context limit, from one histogram of text lengths.

Texts are encoded once and counted by their length in tokens. Sums over the lengths from
the longest down then say, for any context limit, how many texts are longer, how many tokens
stay after truncation, and which share of texts fits. A histogram has one row for each
distinct length, however many texts there are; its running sums are taken in blocks of
lengths and over the totals of blocks, so that no task holds them all.

Defined results: null and empty texts have length 0 and count as texts. An empty table gives
an empty histogram. Repeated rows count each time. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toolcrib.llm.byte_bpe import count_tokens, default_tokenizer
from toolcrib.session import ensure_checkpoint_dir

#: Lengths in a block of the running sums.
BLOCK = 4096


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """``n_docs`` for each distinct ``n_tokens``."""
    return lengths.groupBy(F.col(length).cast("long").alias("n_tokens")).agg(F.count(F.lit(1)).alias("n_docs"))


def limit_curve(histogram: DataFrame) -> DataFrame:
    """What each distinct length would mean as a context limit.

    For a limit L: ``docs_longer`` and ``tokens_longer`` are the texts of more than L tokens
    and their tokens, ``tokens_kept`` is the corpus after cutting every text to L, and
    ``docs_share`` the share of texts of at most L tokens (so a length is a quantile).
    """
    blocks = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    tokens = F.col("n_tokens") * F.col("n_docs")
    totals = blocks.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum(tokens).alias("block_tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select("block", F.coalesce(F.sum("block_docs").over(above), F.lit(0)).alias("docs_above"),
                           F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
                           F.sum("block_docs").over(everything).alias("docs_total"),
                           F.sum("block_tokens").over(everything).alias("tokens_total"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    curve = (blocks.join(totals, "block")
             .withColumn("docs_longer", F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
             .withColumn("tokens_longer", F.col("tokens_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))))
    return curve.select(
        "n_tokens", "n_docs", "docs_total", "tokens_total", "docs_longer", "tokens_longer",
        (F.col("tokens_total") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_kept"),
        ((F.col("docs_total") - F.col("docs_longer")) / F.col("docs_total")).alias("docs_share"))


def kept_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``docs_longer`` and ``tokens_kept`` for the given limits, which need not be lengths of texts."""
    length, docs = F.col("n_tokens"), F.col("n_docs")
    sums = [F.struct(F.lit(limit).cast("long").alias("context_limit"),
                     F.coalesce(F.sum(F.when(length > limit, docs)), F.lit(0)).alias("docs_longer"),
                     F.coalesce(F.sum(F.least(length, F.lit(limit)) * docs), F.lit(0)).alias("tokens_kept"))
            for limit in limits]
    return histogram.agg(F.array(*sums).alias("found")).select(F.inline("found"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, quantiles and truncated totals of the documents' tokens, for every length as a limit."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    ensure_checkpoint_dir(spark)
    histogram = length_histogram(count_tokens(docs, default_tokenizer())).checkpoint()  # read twice, made once
    return limit_curve(histogram)
