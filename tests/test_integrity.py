"""Integrity jobs against SQL on clean and odd tables, plus planted faults."""

import pytest

from toolcrib.operators import integrity
from toolcrib.plans import integrity_jobs as IJ
from toolcrib.schemas import SPECS
from tests.oracle import check_against_sql

CASES = {
    "row_rule_violations": (IJ.row_rule_violations, IJ.ROW_RULE_VIOLATIONS_SQL, ["table_name", "row_key", "rule"]),
    "key_violations": (IJ.key_violations, IJ.KEY_VIOLATIONS_SQL, ["table_name", "column_name", "value", "rows"]),
    "orphan_ledger_rows": (IJ.orphan_ledger_rows, IJ.ORPHAN_LEDGER_ROWS_SQL, ["id", "tool_id"]),
    "orphan_supply_categories": (IJ.orphan_supply_categories, IJ.ORPHAN_SUPPLY_CATEGORIES_SQL, ["id", "category_id"]),
    "cascade_tool_deletes": (IJ.cascade_tool_deletes, IJ.CASCADE_TOOL_DELETES_SQL, ["id", "tool_id"]),
    "integrity_audit": (IJ.integrity_audit, IJ.INTEGRITY_AUDIT_SQL, ["check", "table_name", "violations"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_integrity_matches_sql(spark, sf01, name):
    job, sql, cols = CASES[name]
    check_against_sql(job(spark, sf01), sf01, sql, label=name, columns=cols)


@pytest.mark.parametrize("name", sorted(CASES))
def test_integrity_matches_sql_on_odd_rows(spark, odd, name):
    job, sql, cols = CASES[name]
    check_against_sql(job(spark, odd), odd, sql, label=name, columns=cols)


def test_planted_faults_are_found(spark):
    cats = spark.createDataFrame([("a", "Tools"), ("a", "Ladders"), (None, "X"), ("b", None), ("c", None)],
                                 SPECS["categories"].schema)
    got = {(r.column_name, r.value, r.rows) for r in integrity.key_violations(cats, SPECS["categories"]).collect()}
    # Two NULL names are allowed in a unique column; the NULL primary key is not.
    assert got == {("id", "a", 2), ("id", None, 1)}


def test_audit_of_clean_tables_has_no_rows(spark, tmp_path):
    from toolcrib.schemas import TABLE_SCHEMAS

    for name in {*IJ.RULE_TABLES, *IJ.KEY_TABLES}:
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert IJ.integrity_audit(spark, str(tmp_path)).count() == 0
