"""Note cleaning against SQL, and its idempotence law."""

import pytest

from toolcrib.operators import changes
from toolcrib.plans import notes_jobs as NJ
from toolcrib.schemas import NOTES
from tests.oracle import check_against_sql


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_clean_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    check_against_sql(NJ.clean_note_entries(spark, d), d, NJ.CLEAN_NOTE_ENTRIES_SQL, label="clean",
                      columns=["id", "entry_clean", "kept"])


def test_cleaning_twice_equals_once(spark):
    rows = [(1, "extra", "a", " \t x  y \r\n", None), (2, "bags", "b", " 　", None),
            (3, "bags", None, None, None), (4, "extra", "c", "Café ", None)]
    df = spark.createDataFrame(rows, NOTES)
    once = changes.clean_text(df, "entry")
    twice = changes.clean_text(once.drop("entry", "kept").withColumnRenamed("entry_clean", "entry"), "entry")
    assert [r.entry_clean for r in once.orderBy("id").collect()] == ["x  y", "", None, "Café"]
    assert [r.entry_clean for r in twice.orderBy("id").collect()] == ["x  y", "", None, "Café"]
    assert [r.kept for r in once.orderBy("id").collect()] == [True, False, False, True]
