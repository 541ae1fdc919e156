"""Supplies: moving spare units to where they are missing, and reading their use from the logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.functions.text import WHITESPACE, fold_name
from toolcrib.operators.sequence import running_sums
from toolcrib.session import saved

#: Characters that may stand around a word of a log entry: the punctuation of ASCII.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def restock_plan(supplies: DataFrame) -> DataFrame:
    """(to_id, line, to_location, from_id, from_location, units) that bring every stock to its threshold.

    Stocks of one supply have the same name but for case and outer whitespace. Think of the units
    that its stocks lack as one row, by id, and of those that others can spare as a second row
    below it. Each stock covers a stretch of its row, and wherever a stretch ends, a delivery
    ends. Units lacking beyond the end of the second row are bought, with a NULL source. Both rows
    are laid out by running sums and met by rank, so no supply is gathered in one place.
    """
    gap = F.col("reorder_threshold").cast("long") - F.col("quantity")
    stocks = supplies.where(gap != 0).select(
        fold_name("name").alias("supply"), "id", "location", F.greatest(gap, F.lit(0)).alias("lack"),
        F.greatest(-gap, F.lit(0)).alias("spare"), (gap > 0).cast("long").alias("lacks"), (gap < 0).cast("long").alias("spares"))
    placed = running_sums(stocks, ["supply"], ["id"], {"lack_end": "lack", "spare_end": "spare", "lack_rank": "lacks",
                                                       "spare_rank": "spares"})
    end = F.when(F.col("lacks") == 1, F.col("lack_end")).otherwise(F.col("spare_end"))
    ends = running_sums(placed.select("supply", "id", end.alias("end"), "lacks", "spares"), ["supply"], ["end", "id"],
                        {"lacks_so_far": "lacks", "spares_so_far": "spares"})
    deliveries = ends.select("supply", (F.col("lacks_so_far") - F.col("lacks") + 1).alias("lack_rank"),
                             (F.col("spares_so_far") - F.col("spares") + 1).alias("spare_rank"))
    to = placed.where("lacks = 1").select(
        "supply", "lack_rank", F.col("id").alias("to_id"), F.col("location").alias("to_location"),
        (F.col("lack_end") - F.col("lack")).alias("to_start"), F.col("lack_end").alias("to_end"))
    source = placed.where("spares = 1").select(
        "supply", "spare_rank", F.col("id").alias("from_id"), F.col("location").alias("from_location"),
        (F.col("spare_end") - F.col("spare")).alias("from_start"), F.col("spare_end").alias("from_end"))
    all_spare = source.groupBy("supply").agg(F.max("from_end").alias("all_spare"))
    met = (deliveries.join(to, ["supply", "lack_rank"]).join(source, ["supply", "spare_rank"], "left")
           .join(all_spare, "supply", "left"))
    start = F.greatest("to_start", F.coalesce("from_start", "all_spare", F.lit(0)))
    lines = met.withColumn("units", F.least("to_end", "from_end") - start).where("units > 0")
    serving = Window.partitionBy("to_id").orderBy(F.col("spare_rank"))
    return lines.select("to_id", F.row_number().over(serving).alias("line"), "to_location", "from_id", "from_location", "units")


def words_of(text: Column) -> Column:
    """The words of a text: between whitespace of any kind, in lower case, without punctuation around them."""
    split = F.split(F.translate(F.lower(text), WHITESPACE, " " * len(WHITESPACE)), " ")
    return F.filter(F.transform(split, lambda w: F.btrim(w, F.lit(PUNCTUATION))), lambda w: w != "")


def supply_mentions(notes: DataFrame, supplies: DataFrame) -> DataFrame:
    """(note_id, position, log, user_name, ts, supply, units) of every supply that a log entry mentions.

    A supply is written as its words; an entry mentions it where they follow each other. Read from
    left to right, the longest supply that starts at a word counts, and reading goes on after it.
    The number just before a mention, of four digits at most, tells the units, unless it belongs to
    a mention itself; without one it is a single unit.

    Phrases of an entry meet the supplies' names in a join. There are as many phrases at a word as
    supply names have different lengths.
    """
    names = supplies.select(words_of(F.col("name")).alias("words")).where(F.size("words") > 0)
    names = saved(names.select(F.array_join("words", " ").alias("supply"), F.size("words").alias("n")).distinct(), "supply-names")
    lengths = sorted(r.n for r in names.select("n").distinct().collect())
    entries = notes.select(F.col("id").alias("note_id"), words_of(F.col("entry")).alias("words")).where(F.size("words") > 0)
    starts = entries.select("note_id", F.posexplode("words").alias("at", "first"), "words")
    phrases = starts.select("note_id", "at", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("n"), "words").where(
        F.col("at") + F.col("n") <= F.size("words"))
    phrases = phrases.select("note_id", "at", "n", F.array_join(F.slice("words", F.col("at") + 1, F.col("n")), " ").alias("supply"),
                             F.when(F.col("at") > 0, F.get("words", F.col("at") - 1)).alias("before"))
    found = phrases.join(names, ["supply", "n"]).groupBy("note_id", "at").agg(F.max(F.struct("n", "supply", "before")).alias("m"))
    listed = found.groupBy("note_id").agg(F.array_sort(F.collect_list(F.struct("at", "m.n", "m.supply", "m.before"))).alias("all"))
    # Keeps a mention if the one kept last ends before it; ``free`` tells whether the word before it is in none.
    none = F.expr("struct(0 AS end, CAST(array() AS array<struct<at:int,supply:string,before:string,free:boolean>>) AS kept)")
    read = F.aggregate("all", none, lambda done, m: F.when(m["at"] < done["end"], done).otherwise(F.struct(
        (m["at"] + m["n"]).alias("end"), F.concat(done["kept"], F.array(F.struct(
            m["at"].alias("at"), m["supply"].alias("supply"), m["before"].alias("before"),
            (m["at"] > done["end"]).alias("free")))).alias("kept"))))
    mentions = listed.select("note_id", F.inline(read["kept"]))
    units = F.when(F.col("free") & F.col("before").rlike("^[0-9]{1,4}$"), F.col("before").cast("int")).otherwise(1)
    lines = notes.select(F.col("id").alias("note_id"), "log", "user_name", "ts")
    return mentions.join(lines, "note_id").select(
        "note_id", (F.col("at") + 1).cast("int").alias("position"), "log", "user_name", "ts", "supply", units.alias("units"))
