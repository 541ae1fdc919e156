"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so a policy is only a mask: a new version, or the question what a rule alone
removes, is answered from the bits without reading a text again.

Everything is a column expression on the text itself; no document meets another, so nothing
is shuffled. Repeated 3-word windows are compared by their 64-bit hashes.

Defined results: a null or blank text has no words, measures 0 everywhere and fails the rule
for short texts. Repeated rows are judged alike, each on its own. An empty table gives an
empty ledger. Columns of the input that have the name of an added one are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

_WHITE_RUN = "[ \\t-\\r]+"
#: Rules by name, in the order of their bits: SQL that is true where a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
}
#: The rules that each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "standard": tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def mask_of(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _count(text: Column, characters: str) -> Column:
    """How many characters of a class the text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES``."""
    kept = [c for c in docs.columns if c not in MEASURES and not c.startswith("_q_")]
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(WHITE))
    parts = docs.select(*kept, F.when(trimmed == "", F.array().cast("array<string>"))
                        .otherwise(F.split(trimmed, _WHITE_RUN)).alias("_q_words"),
                        F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "").alias("_q_lines"))
    windows = F.when(F.size("_q_words") < 3, F.array().cast("array<bigint>")).otherwise(F.slice(
        F.transform("_q_words", lambda word, i: F.xxhash64(word, F.get("_q_words", i + 1), F.get("_q_words", i + 2))),
        F.lit(1), F.size("_q_words") - 2))
    parts = parts.withColumn("_q_windows", windows)
    # Only a text that has a repeated window is sorted: equal windows then stand side by side.
    placed = F.when(F.size(F.array_distinct("_q_windows")) < F.size("_q_windows"), F.sort_array(
        F.transform("_q_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))))
    parts = parts.withColumn("_q_placed", placed)
    same = lambda item, other: F.coalesce(item["window"] == F.get("_q_placed", other)["window"], F.lit(False))
    repeated = F.sort_array(F.transform(
        F.filter("_q_placed", lambda item, i: same(item, i - 1) | same(item, i + 1)), lambda item: item["at"]))
    # Each window covers three words, less those that the window before it has covered.
    covered = F.aggregate(
        repeated, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda seen, at: F.struct(at.alias("last"), (seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words")),
        lambda seen: seen["words"])
    measures = F.struct(
        F.size("_q_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, _WHITE_RUN, "")).cast("long").alias("word_chars"),
        _count(body, SYMBOLS).cast("long").alias("n_symbols"),
        _count(body, "\\p{Lu}").cast("long").alias("n_capitals"),
        F.size("_q_lines").cast("long").alias("n_lines"),
        (F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    # Spark moves a filter on a plain column below it, and would then measure once for each mention.
    return parts.select(*kept, F.inline(F.array(measures)))


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with their measurements and ``failed_rules``, one bit for each rule that a document fails."""
    bits = F.lit(0).cast("long")
    for place, failed in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(failed), F.lit(1 << place)).otherwise(0))
    return measure(docs, text).withColumn("failed_rules", bits)


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a version of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame) -> DataFrame:
    """For each policy and rule: the documents that fail the rule, and those that no other rule would remove.

    Documents are first counted by their bits, of which there are few.
    """
    patterns = ledger.groupBy("failed_rules").count()
    cases = [F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"), F.lit(mask_of((rule,))).alias("bit"),
                      F.lit(mask_of(rules)).alias("mask")) for policy, rules in POLICIES.items() for rule in rules]
    failed = F.col("failed_rules").bitwiseAND(F.col("case.mask"))
    return (patterns.withColumn("case", F.explode(F.array(*cases)))
            .groupBy("case.policy", "case.rule")
            .agg(F.sum(F.when(failed.bitwiseAND(F.col("case.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(failed == F.col("case.bit"), F.col("count")).otherwise(0)).alias("n_failed_only")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements, failure bits and the standard policy's verdict for every document."""
    ledger = rule_ledger(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes("standard").alias("kept"),
                         "n_lines", "n_capitals", "failed_rules")
