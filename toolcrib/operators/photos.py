"""Photo jobs: plan sizes, render renditions and audit stored photos, all in the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.photo_codec import (INFO_TYPE, fit_longer_side, fit_width, photo_info, photo_render,
                                            register_photo_functions)

#: Rendition limits: longer side of the full image, width of the thumbnail, JPEG quality.
FULL_MAX_SIDE, THUMB_MAX_WIDTH, JPEG_QUALITY = 1200, 300, 80


def plan_renditions(uploads: DataFrame, max_side: int = FULL_MAX_SIDE, thumb_width: int = THUMB_MAX_WIDTH) -> DataFrame:
    """(path, width, height, full_*, thumb_*) for every readable upload.

    Decoding runs in the JVM; the sizes are plain column arithmetic. A planned zero
    side is kept here (rendering refuses it).
    """
    register_photo_functions(uploads.sparkSession)
    info = uploads.select("path", photo_info(F.col("content")).alias("_i")).where(F.col("_i.ok"))
    w, h = F.col("_i.width"), F.col("_i.height")
    fw, fh = fit_longer_side(w, h, max_side)
    sized = info.select("path", w.alias("width"), h.alias("height"), fw.alias("full_width"), fh.alias("full_height"))
    tw, th = fit_width(F.col("full_width"), F.col("full_height"), thumb_width)
    return sized.select("*", tw.alias("thumb_width"), th.alias("thumb_height"))


def render_renditions(uploads: DataFrame, max_side: int = FULL_MAX_SIDE, thumb_width: int = THUMB_MAX_WIDTH,
                      quality: int = JPEG_QUALITY) -> DataFrame:
    """Uploads with ``ok``, both JPEGs and the sizes read back from the JPEG bytes.

    Uploads are spread over all task slots by path first: one image can take a
    second to render, so balance matters more than moving the bytes once. The
    partition count is explicit so AQE does not coalesce the (small in bytes, heavy
    in work) partitions back into one task.
    """
    spark = uploads.sparkSession
    register_photo_functions(spark)
    spread = uploads.repartition(spark.sparkContext.defaultParallelism, F.col("path"))
    r = spread.select("*", photo_render(F.col("content"), max_side, thumb_width, quality).alias("_r"))
    r = r.select(*uploads.columns, F.coalesce(F.col("_r.ok"), F.lit(False)).alias("ok"),
                 F.col("_r.full").alias("image_full"), F.col("_r.thumb").alias("image_thumb"))
    # Read each JPEG once; the struct is aliased so its fields do not re-run the decoder.
    r = r.select("*", photo_info(F.col("image_full")).alias("_fi"), photo_info(F.col("image_thumb")).alias("_ti"))
    return r.select(*uploads.columns, "ok", "image_full", "image_thumb",
                    F.col("_fi.width").alias("full_width"), F.col("_fi.height").alias("full_height"),
                    F.col("_ti.width").alias("thumb_width"), F.col("_ti.height").alias("thumb_height"))


def audit_photos(items: DataFrame) -> DataFrame:
    """Per item and photo column: 'missing', 'corrupt' or 'ok' with the oriented size.

    Only rows that carry bytes are decoded; they are spread over all task slots
    (decoding is heavy, the rows are few) and each column is decoded once.
    """
    spark = items.sparkSession
    register_photo_functions(spark)
    present = [(F.length(F.col(c)) > 0) for c in ("image_full", "image_thumb")]
    any_photo = F.coalesce(present[0] | present[1], present[0], present[1], F.lit(False))
    base = items.select("id", "image_full", "image_thumb")
    decoded = (base.where(any_photo).repartition(spark.sparkContext.defaultParallelism, "id")
                   .select("id", "image_full", "image_thumb",
                           photo_info(F.col("image_full")).alias("_fi"), photo_info(F.col("image_thumb")).alias("_ti")))
    blank = base.where(~any_photo).select("id", "image_full", "image_thumb",
                                          F.lit(None).cast(INFO_TYPE).alias("_fi"), F.lit(None).cast(INFO_TYPE).alias("_ti"))
    both = decoded.unionByName(blank)
    cols = [F.col("id")]
    for col, info, prefix in (("image_full", "_fi", "full"), ("image_thumb", "_ti", "thumb")):
        c = F.col(col)
        missing = c.isNull() | (F.length(c) == 0)
        ok = ~missing & F.coalesce(F.col(f"{info}.ok"), F.lit(False))
        cols += [F.when(missing, "missing").when(ok, "ok").otherwise("corrupt").alias(f"{prefix}_status"),
                 F.when(ok, F.col(f"{info}.width")).alias(f"{prefix}_width"),
                 F.when(ok, F.col(f"{info}.height")).alias(f"{prefix}_height")]
    return both.select(*cols)
