"""Note log jobs: clean submitted entries the way the note form does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.functions.text import WHITESPACE_SQL
from toolcrib.operators import changes
from toolcrib.session import run_dir
from toolcrib.sources.tables import Tables, write_snapshot


def clean_note_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strip every note entry; write kept rows and blank rejects separately."""
    cleaned = changes.clean_text(Tables(spark, base_dir)("notes"), "entry")
    out = run_dir(spark, "clean-notes")
    write_snapshot(cleaned, f"{out}/cleaned")
    done = spark.read.parquet(f"{out}/cleaned")
    write_snapshot(done.where(F.col("kept")).drop("entry_clean", "kept"), f"{out}/kept")
    write_snapshot(done.where(~F.col("kept")).drop("entry_clean", "kept"), f"{out}/rejects")
    return done.select("id", "entry_clean", "kept")


CLEAN_NOTE_ENTRIES_SQL = f"""
SELECT id, trim(entry, {WHITESPACE_SQL}) AS entry_clean,
       coalesce(length(trim(entry, {WHITESPACE_SQL})) > 0, false) AS kept
FROM notes"""
