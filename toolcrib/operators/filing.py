"""Filing items: a category for each item name, learned from the names of the other items.

A naive Bayes classifier trained by counting words per category. Training and judging are plain
aggregates over all names, and each item's own words are taken out of the counts before it is
judged, so an item's own category has no say in its suggestion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.categories import CATEGORY_NAMES, category_position
from toolcrib.functions.text import blank

#: Added to each count, so that a word that is new to a category doesn't rule it out.
SMOOTHING = 0.1


def _per_category(make) -> list[Column]:
    """One column for each listed category, named by its position."""
    return [make(i).alias(f"c{i}") for i in range(len(CATEGORY_NAMES))]


def suggest_categories(tools: DataFrame) -> DataFrame:
    """(id, category, suggested) for every item with a name that isn't blank.

    Items whose category is listed teach. The words of a name are its runs of letters in lower
    case; numbers tell items apart, not categories. A name without words gets the most common
    category. Equal scores go to the category listed first. Where no other item teaches, nothing
    is suggested.
    """
    named = tools.where(~blank("name")).select("id", "category", category_position("category").alias("_own"),
                                               F.regexp_extract_all(F.lower("name"), F.lit(r"\p{L}+"), 0).alias("_words"))
    words = named.select("id", "category", "_own", F.explode_outer("_words").alias("_word"))
    words = words.groupBy("id", "category", "_own", "_word").agg(F.count("_word").alias("_times"))
    known = words.where("_word IS NOT NULL").groupBy("_word").agg(
        *_per_category(lambda i: F.sum(F.when(F.col("_own") == i, F.col("_times")).otherwise(0))))
    items = named.agg(*_per_category(lambda i: F.count_if(F.col("_own") == i))).first()
    totals = known.agg(F.count(F.lit(1)).alias("n"), *_per_category(lambda i: F.coalesce(F.sum(f"c{i}"), F.lit(0)))).first()

    lengths = named.select("id", F.size("_words").alias("_length"))
    judged = words.join(known, "_word", "left").join(lengths, "id")

    def fit(i: int) -> Column:
        own = F.col("_own").eqNullSafe(F.lit(i)).cast("int")
        share = (F.col(f"c{i}") - own * F.col("_times") + SMOOTHING) / (
            F.lit(totals[f"c{i}"]) - own * F.col("_length") + SMOOTHING * (totals["n"] + 1))
        return F.coalesce(F.sum(F.col("_times") * F.ln(share)), F.lit(0.0))

    def others(i: int) -> Column:
        return F.lit(items[f"c{i}"]) - F.col("_own").eqNullSafe(F.lit(i)).cast("int")

    fits = judged.groupBy("id", "category", "_own").agg(*_per_category(fit))
    # Rounding keeps the order of summation out of ties.
    scores = F.array(*[F.round(F.col(f"c{i}") + F.ln(others(i) + SMOOTHING), 9) for i in range(len(CATEGORY_NAMES))])
    teachers = F.lit(sum(items)) - F.col("_own").isNotNull().cast("int")
    best = F.array_position(scores, F.array_max(scores)).cast("int")
    names = F.array(*map(F.lit, CATEGORY_NAMES))
    return fits.select("id", "category", F.when(teachers > 0, F.element_at(names, best)).alias("suggested"))
