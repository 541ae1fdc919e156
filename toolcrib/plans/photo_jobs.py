"""Photo jobs: list uploads, plan and render renditions, audit and ingest them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.operators import changes, photos
from toolcrib.session import run_dir
from toolcrib.sources.photos import uploads
from toolcrib.sources.tables import Tables, write_snapshot


def scan_photo_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded files of the photo types with the item id from the file name."""
    return uploads(Tables(spark, base_dir)("photos", ["path", "length"])).select("path", "tool_id", "length")


SCAN_PHOTO_FILES_SQL = """
SELECT path,
       CASE WHEN regexp_matches(CASE WHEN contains(split_part(path, '/', -1), '.')
                                     THEN regexp_extract(split_part(path, '/', -1), '^(.*)\\.[^.]*$', 1)
                                     ELSE split_part(path, '/', -1) END, '^[0-9]+$')
            THEN TRY_CAST(CASE WHEN contains(split_part(path, '/', -1), '.')
                               THEN regexp_extract(split_part(path, '/', -1), '^(.*)\\.[^.]*$', 1)
                               ELSE split_part(path, '/', -1) END AS BIGINT) END AS tool_id,
       length
FROM photos
WHERE contains(path, '.') AND lower(split_part(path, '.', -1)) IN ('png', 'jpg', 'jpeg', 'webp')"""


def plan_photo_renditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target sizes of both renditions for every readable upload."""
    return photos.plan_renditions(uploads(Tables(spark, base_dir)("photos", ["path", "content"])))


def render_photo_renditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Render every upload into two JPEGs; keep the bytes for attaching, return the sizes."""
    rendered = photos.render_renditions(uploads(Tables(spark, base_dir)("photos")))
    out = run_dir(spark, "render-photos")
    write_snapshot(rendered.drop("content"), f"{out}/renditions")
    return spark.read.parquet(f"{out}/renditions").select(
        "path", "ok", "full_width", "full_height", "thumb_width", "thumb_height")


def audit_stored_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and oriented size of each item's stored photos."""
    return photos.audit_photos(Tables(spark, base_dir)("tools", ["id", "image_full", "image_thumb"]))


def ingest_tool_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan, render and store photos; failed uploads keep the old photos and are listed."""
    t = Tables(spark, base_dir)
    out = run_dir(spark, "ingest-photos")
    rendered = photos.render_renditions(uploads(t("photos")))
    write_snapshot(rendered.drop("content"), f"{out}/renditions")
    done = spark.read.parquet(f"{out}/renditions")
    write_snapshot(done.where(~F.col("ok")).select("path", "tool_id", "length"), f"{out}/failed")
    good = done.where(F.col("ok") & F.col("tool_id").isNotNull())
    report, new_tools = changes.attach_photos(t("tools"), good)
    write_snapshot(new_tools, f"{out}/tools")
    sizes = good.select(F.col("path").alias("source_path"), "full_width", "full_height", "thumb_width", "thumb_height")
    return report.select("id", "source_path").join(sizes, "source_path").select(
        "id", "source_path", "full_width", "full_height", "thumb_width", "thumb_height")
