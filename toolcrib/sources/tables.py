"""Read tables with their declared schema; write snapshots to fresh paths.

A snapshot is never overwritten in place: a change job reads ``tools`` and
writes the next ``tools`` to a new path, so a failed or retried job never sees a
half-written input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from toolcrib.schemas import PHOTO_COLS, TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """The table as a source of a stream, be it a folder or a single file.

    Spark takes a single file only by a pattern, so the name is one that fits nothing else.
    """
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    ``columns`` projects early so the scan's ReadSchema holds only what is used
    (photo bytes in particular stay on disk unless asked for).
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


@dataclass
class Tables:
    """Lazy accessors for the tables of one folder."""
    spark: SparkSession
    base_dir: str

    def __call__(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, columns)


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists",
                   partition_by: list[str] | None = None, compression: str | None = None) -> str:
    """Write ``df`` as parquet to ``path`` (a new path by default) and return it."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_catalog(items: DataFrame, earlier: DataFrame, out_dir: str) -> None:
    """Write changed items to ``tools``, and the photos of the earlier catalog to ``tool_photos``.

    Photos are stored by item id and copied as they are read, so no join or shuffle moves
    their bytes when only other columns change. ``changes.with_photos`` puts both together;
    photos of deleted items find no item there.
    """
    write_snapshot(items, f"{out_dir}/tools")
    stored = earlier.select("id", *PHOTO_COLS).where(" OR ".join(f"{c} IS NOT NULL" for c in PHOTO_COLS))
    write_snapshot(stored, f"{out_dir}/tool_photos")
