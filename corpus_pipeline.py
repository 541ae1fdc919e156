"""From raw documents to token ids: the stages of a training corpus, each a Spark job.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; ``run`` writes each
result as Parquet and hands it on to the next stage. All stages but the last keep the columns
of ``documents``. Null or empty texts go in the first stage, with all others that are too
short; a stage on an empty table returns an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.llm import byte_bpe, decontamination, line_dedup, ngram_join, quality_rules
from toolcrib.session import run_dir


def _with_columns_of(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew where it is one of them."""
    length = F.length("text").cast("long")
    return result.select(*[length.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return docs.select("*", F.struct("*").alias("_doc")).transform(quality_rules.rule_ledger).where(
        quality_rules.passes("standard")).select("_doc.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return _with_columns_of(line_dedup.drop_boilerplate(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word n-grams."""
    return ngram_join.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a notable part of benchmark text."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _with_columns_of(decontamination.find_benchmark_text(docs, benchmark).where("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id`` and token ids of every document that is left."""
    encoded = byte_bpe.encode(docs.select("doc_id", "text"), byte_bpe.default_tokenizer())
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of the last."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, base_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
