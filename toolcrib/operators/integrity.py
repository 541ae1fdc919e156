"""Data-quality jobs: the declared rules, keys and references, checked over whole tables.

Parquet tables cannot enforce CHECK, PRIMARY KEY or FOREIGN KEY constraints, so the
rules in ``toolcrib.schemas.SPECS`` become jobs that return the offending rows. As in
SQL, a rule whose condition is NULL passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.schemas import TableSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_key(df: DataFrame):
    """The row's first column as text (decimal for integers)."""
    return F.col(df.columns[0]).cast("string")


def row_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, row_key, rule): one row per row and broken rule, from a single scan."""
    if not spec.rules:
        return None
    broken = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.expr(r.condition), F.lit(True)), F.lit(r.name)) for r in spec.rules]))
    return df.select(F.lit(spec.name).alias("table_name"), row_key(df).alias("row_key"),
                     F.explode(broken).alias("rule"))


def key_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, column_name, value, rows) for repeated keys and NULL primary keys.

    A unique column allows any number of NULLs; a primary key allows none, reported
    as one row with a NULL value and the NULL count.
    """
    frames = []
    for col in ([spec.primary_key] if spec.primary_key else []) + list(spec.unique):
        counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        dup = counts.where(F.col(col).isNotNull() & (F.col("rows") > 1))
        if col != spec.primary_key:
            counts = dup
        else:
            counts = counts.where((F.col(col).isNotNull() & (F.col("rows") > 1)) | F.col(col).isNull())
        frames.append(counts.select(F.lit(spec.name).alias("table_name"), F.lit(col).alias("column_name"),
                                    F.col(col).cast("string").alias("value"), "rows"))
    return _union(frames) if frames else None


def orphans(child: DataFrame, parent: DataFrame, fk: str, parent_key: str = "id") -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent key."""
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")


def audit_summary(rule_rows: DataFrame, key_rows: DataFrame, orphan_rows: DataFrame) -> DataFrame:
    """(check, table_name, violations) for every check with at least one violation.

    ``rule_rows`` and ``orphan_rows`` hold one row per offending row with columns
    (table_name, check); ``key_rows`` is the output of ``key_violations``.
    """
    rules = rule_rows.groupBy("check", "table_name").agg(F.count(F.lit(1)).alias("violations"))
    keys = (key_rows.withColumn("check", F.when(F.col("value").isNull(), F.concat(F.lit("null_"), "column_name"))
                                          .otherwise(F.concat(F.lit("duplicate_"), "column_name")))
                    .groupBy("check", "table_name").agg(F.sum("rows").cast("long").alias("violations")))
    orph = orphan_rows.groupBy("check", "table_name").agg(F.count(F.lit(1)).alias("violations"))
    return rules.unionByName(keys).unionByName(orph).where(F.col("violations") > 0)
