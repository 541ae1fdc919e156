"""Removal of a site's boilerplate lines, found by how many of its pages hold them.

For each site, the pages that contain a line are divided by all its pages; a line above the
ratio goes from every page of that site. Pages that are equal or nearly so count once, both among
those with the line and among all: else the copies of one article would make boilerplate of it, or
hide the boilerplate of the other pages. Near copies are looked for among pages that share long
lines with a few others.

Short lines may recur by chance, so they need a high ratio. A long line doesn't, so a few pages
are enough.

Lines are compared by the 64-bit hash of their text without white space around it. The lines of
a site form one array; Spark broadcasts the arrays where their measured size allows it and joins
by site otherwise.

Defined results: null texts stay null, blank lines stay, and a text of boilerplate alone
becomes an empty one; no row is removed. Pages without a site are left as they are. Repeated
rows are cleaned alike. An empty table gives an empty result. Other columns pass unchanged,
whatever their names, but for an earlier ``n_dropped_lines``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.llm.near_copies import near_copies, sketch
from toolcrib.session import saved, ship_package

#: A line is boilerplate on more than this share of a site's pages, and on so many pages at least.
RATIO, LEAST_PAGES = 0.1, 5
#: The same for lines of so many characters.
LONG, LONG_RATIO, LONG_LEAST_PAGES = 40, 0.001, 3
WHITE = " \t\n\x0b\f\r"


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE)))


def _is_long(line: Column) -> Column:
    return F.length(F.btrim(line, F.lit(WHITE))) >= LONG


def _near_copies_with(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``page`` of every near copy of another page of its site, among pages that hold some of the site's ``lines``."""
    ship_package(docs.sparkSession)
    keys = F.transform(F.filter(F.split("text", "\n"), _is_long), _line_key)
    holders = docs.join(lines, "site").where(F.arrays_overlap("lines", keys)).select("site", "page", "text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = pa.array([sketch(value.as_py()) for value in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], sketches], names=["site", "page", "sketch"])

    pages = saved(holders.mapInArrow(work, "site string, page long, sketch binary")
                   .groupBy("site", "page").agg(F.first("sketch").alias("sketch")), "line-pages")
    return near_copies(pages, "site", "page")


def _repeated_lines(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``site``, ``line`` and ``long`` of lines on enough of the site's ``pages``."""
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("site_pages"))
    counts = pages.select("site", F.inline("lines")).groupBy("site", "line", "long").agg(F.count(F.lit(1)).alias("pages"))
    return (counts.where(F.col("pages") >= F.when(F.col("long"), LONG_LEAST_PAGES).otherwise(least_pages)).join(totals, "site")
            .where(F.col("pages") > F.when(F.col("long"), LONG_RATIO).otherwise(ratio) * F.col("site_pages"))
            .select("site", "line", "long"))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """``lines``, the hashes of the boilerplate lines of each ``site`` that has any."""
    docs = docs.where(F.col(site).isNotNull() & F.col(text).isNotNull()).select(
        F.col(site).cast("string").alias("site"), F.xxhash64(F.col(site).cast("string"), text).alias("page"),
        F.col(text).alias("text"))
    filled = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    keyed = F.transform(filled, lambda line: F.struct(_line_key(line).alias("line"), _is_long(line).alias("long")))
    pages = saved(docs.select("site", "page", F.array_distinct(keyed).alias("lines"))
                   .groupBy("site", "page").agg(F.first("lines").alias("lines")), "page-lines")
    long_lines = saved(_repeated_lines(pages, ratio, least_pages).where("long")
                        .groupBy("site").agg(F.collect_set("line").alias("lines")), "long-lines")
    told_once = pages.join(_near_copies_with(docs, long_lines), "page", "left_anti")
    return _repeated_lines(told_once, ratio, least_pages).groupBy("site").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO,
                     least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs`` without their sites' boilerplate lines, and ``n_dropped_lines``."""
    found = saved(boilerplate_lines(docs, site, text, ratio, least_pages), "boilerplate-lines")
    # The document is kept in one column of its own, out of the way of the working columns.
    rows = docs.drop("n_dropped_lines")
    joined = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("doc"), F.col(site).cast("string").alias("site"),
                         F.split(text, "\n").alias("old")).join(found, "site", "left")
    kept = joined.withColumn("kept", F.filter("old", lambda line: ~F.array_contains("lines", _line_key(line))))
    changed = F.col("lines").isNotNull() & F.col("old").isNotNull()
    columns = [F.when(changed, F.array_join("kept", "\n")).otherwise(F.col("doc")[c]).alias(c) if c == text
               else F.col("doc")[c].alias(c) for c in rows.columns]
    return kept.select(*columns, F.when(changed, F.size("old") - F.size("kept")).otherwise(0).alias("n_dropped_lines"))


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the lines that its source repeats on many pages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text")
    return drop_boilerplate(docs)
