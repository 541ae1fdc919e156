"""Copies of the history for outside analysts: every person's rows stay together, nobody's name does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.functions.text import strip_ws
from toolcrib.operators.custody import named_holder
from toolcrib.session import saved

#: Runs of letters and digits, and what lies between them.
_PIECES = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_WORD = r"^[\p{L}\p{N}]"
PLACEHOLDER = "[name]"


def pseudonyms(*named: DataFrame) -> DataFrame:
    """(user_name, person): a random id for each distinct name in the ``user_name`` columns of the tables.

    The ids are drawn at random, so write the result once and read it back.
    """
    names = named[0].select("user_name")
    for other in named[1:]:
        names = names.unionByName(other.select("user_name"))
    return names.where(named_holder()).distinct().withColumn("person", F.expr("uuid()"))


def with_person(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` with ``person`` in place of ``user_name``; a value that names nobody stays."""
    mapped = known.withColumnRenamed("user_name", "_name")
    joined = rows.join(mapped, F.when(named_holder(), F.col("user_name")) == F.col("_name"), "left")
    return joined.withColumn("person", F.coalesce("person", "user_name")).drop("_name", "user_name")


def _words(notes: DataFrame) -> DataFrame:
    """(id, word, start) of every run of letters and digits in the entries; starts count from 1."""
    pieces = notes.select("id", F.posexplode(F.regexp_extract_all("entry", F.lit(_PIECES), 0)).alias("at", "piece"))
    before = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + 1
    return pieces.select("id", F.lower("piece").alias("word"), start.cast("int").alias("start")).where(F.col("word").rlike(_WORD))


def without_names(notes: DataFrame, names: DataFrame) -> DataFrame:
    """``notes`` with every name in ``entry`` replaced by ``PLACEHOLDER``; ``names`` has one column.

    Case makes no difference, but a letter or digit next to a name makes it another word. Of names
    that overlap the first counts, then the longest. Words of the entries meet the first words of the names in
    a join, and only where they are equal is the rest compared. A name without any letter or digit
    is not looked for.
    """
    value = strip_ws(F.col(names.columns[0]))
    wanted = names.select(F.lower(value).alias("name"), F.length(value).alias("size")).where("size > 0").distinct()
    first = F.regexp_extract("name", r"[\p{L}\p{N}]+", 0)
    wanted = wanted.withColumn("first", first).where("first != ''").withColumn("ahead", F.expr("locate(first, name) - 1"))
    wanted = saved(wanted, "names-wanted")
    near = _words(notes).join(wanted, F.col("word") == F.col("first")).select(
        "id", "name", "size", (F.col("start") - F.col("ahead")).alias("begin")).where("begin > 0").join(notes.select("id", "entry"), "id")
    found = near.where(
        (F.lower(F.expr("substring(entry, begin, size)")) == F.col("name"))
        & ~F.expr("substring(entry, begin + size, 1)").rlike(_WORD)
        & ((F.col("begin") == 1) | ~F.expr("substring(entry, begin - 1, 1)").rlike(_WORD)))
    spans = found.groupBy("id", "begin").agg(F.max("size").alias("size")).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("begin", "size"))).alias("_spans"))
    entry = F.col("entry")
    cleaned = F.aggregate("_spans", F.expr("struct(1 AS next, '' AS text)"), lambda done, span: F.when(
        span["begin"] < done["next"], done).otherwise(F.struct(
            (span["begin"] + span["size"]).alias("next"),
            F.concat(done["text"], F.substring(entry, done["next"], span["begin"] - done["next"]), F.lit(PLACEHOLDER)).alias("text"))),
        lambda done: F.concat(done["text"], F.substring(entry, done["next"], F.length(entry))))
    return notes.join(spans, "id", "left").select(
        *[F.when(F.col("_spans").isNull(), entry).otherwise(cleaned).alias(c) if c == "entry" else F.col(c) for c in notes.columns])
