"""Uploaded photo files: listing them and naming the item each one is for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: File extensions accepted as photo uploads (compared case-insensitively).
PHOTO_EXTENSIONS = ["png", "jpg", "jpeg", "webp"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def file_extension(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the path ('' when there is none)."""
    p = _c(path)
    return F.when(F.instr(p, ".") > 0, F.lower(F.substring_index(p, ".", -1))).otherwise(F.lit(""))


def file_stem(path: Column | str) -> Column:
    """Text after the last '/' and before the last '.' of the path."""
    name = F.substring_index(_c(path), "/", -1)
    return F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def stem_tool_id(path: Column | str) -> Column:
    """The item id named by the file stem when it is all ASCII digits, else NULL."""
    stem = file_stem(path)
    return F.when(stem.rlike("^[0-9]+$"), stem.try_cast("bigint"))


def is_upload(path: Column | str) -> Column:
    return file_extension(path).isin(*PHOTO_EXTENSIONS)


def uploads(photos: DataFrame) -> DataFrame:
    """Photo-type files of a binary-file listing, with the item id from the file name."""
    return photos.where(is_upload("path")).withColumn("tool_id", stem_tool_id("path"))


def scan_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read an upload folder as a binary-file listing (path, modificationTime, length, content).

    The glob keeps other files out of the listing before any byte is read; the
    extension test is repeated case-insensitively, which a glob cannot express.
    Content is only read for rows that survive the filters. Spark's file sources
    skip zero-byte files, so empty uploads (failed ones anyway) are not listed.
    """
    globs = "*.{" + ",".join(sorted({e for x in PHOTO_EXTENSIONS for e in (x, x.upper())})) + "}"
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", globs)
                    .option("recursiveFileLookup", "true").load(folder))
    return listing.where(is_upload("path"))
