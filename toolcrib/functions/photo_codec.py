"""Photo codec functions: JDK image codecs exposed as Spark SQL functions.

No Python image library is needed: a small Java UDF over ``javax.imageio`` decodes,
orients, resizes and encodes inside the executors' JVMs, so photo bytes never cross
into Python. The Java sources ship with the package; ``register_photo_functions``
compiles them once per application in a temporary folder, adds the jar with
``ADD JAR`` (which also ships it to executors) and registers:

* ``photo_info(bytes) -> struct<ok, width, height>`` (size after EXIF orientation)
* ``photo_render(bytes, max_side, thumb_width, quality) -> struct<ok, full, thumb>``

A prebuilt jar can be named with the ``toolcrib.photoCodecJar`` setting instead.
The JDK codecs read PNG, JPEG, GIF and BMP; WebP uploads count as unreadable.
"""

from __future__ import annotations

import glob
import os
import subprocess
import tempfile
import zipfile

import pyspark
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JAR_CONF = "toolcrib.photoCodecJar"
SOURCES = os.path.join(os.path.dirname(os.path.abspath(__file__)), "jvm")

INFO_TYPE = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("width", T.IntegerType()),
                          T.StructField("height", T.IntegerType())])
RENDER_TYPE = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("full", T.BinaryType()),
                            T.StructField("thumb", T.BinaryType())])

_JARS: dict[str, str] = {}


def build_jar(target_dir: str) -> str:
    """Compile the codec sources against Spark's jars and pack them into a jar."""
    spark_jars = os.path.join(os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__), "jars")
    classes = os.path.join(target_dir, "classes")
    os.makedirs(classes, exist_ok=True)
    sources = sorted(glob.glob(os.path.join(SOURCES, "*.java")))
    subprocess.run(["javac", "-nowarn", "-d", classes, "-cp", os.path.join(spark_jars, "*"), *sources],
                   check=True, capture_output=True)
    jar = os.path.join(target_dir, "toolcrib-photo-codec.jar")
    with zipfile.ZipFile(jar, "w") as z:
        for root, _, files in os.walk(classes):
            for name in files:
                path = os.path.join(root, name)
                z.write(path, os.path.relpath(path, classes))
    return jar


def register_photo_functions(spark: SparkSession) -> None:
    """Make ``photo_info`` and ``photo_render`` callable in this session (idempotent).

    The jar is built once per application in a temporary folder of the driver; ``ADD JAR``
    sends it to the executors. Functions belong to a session, so each session gets its own.
    """
    if spark.catalog.functionExists("photo_info"):
        return
    app = spark.sparkContext.applicationId
    if app not in _JARS:
        _JARS[app] = spark.conf.get(JAR_CONF, None) or build_jar(tempfile.mkdtemp(prefix="toolcrib-codec-"))
    spark.sql(f"ADD JAR {_JARS[app]}")
    spark.udf.registerJavaFunction("photo_info", "toolcrib.photos.PhotoInfo", INFO_TYPE)
    spark.udf.registerJavaFunction("photo_render", "toolcrib.photos.PhotoRender", RENDER_TYPE)


def photo_info(content: Column) -> Column:
    return F.call_udf("photo_info", content)


def photo_render(content: Column, max_side: int, thumb_width: int, quality: int) -> Column:
    return F.call_udf("photo_render", content, F.lit(max_side), F.lit(thumb_width), F.lit(quality))


def fit_longer_side(w: Column, h: Column, max_side: int) -> tuple[Column, Column]:
    """Full rendition size: longer side at most ``max_side``, truncated after a double multiply."""
    scale_w = F.floor(w.cast("double") * (F.lit(float(max_side)) / h.cast("double"))).cast("int")
    scale_h = F.floor(h.cast("double") * (F.lit(float(max_side)) / w.cast("double"))).cast("int")
    small = F.greatest(w, h) <= max_side
    fw = F.when(small, w).when(w >= h, F.lit(max_side)).otherwise(scale_w)
    fh = F.when(small, h).when(w >= h, scale_h).otherwise(F.lit(max_side))
    return fw, fh


def fit_width(w: Column, h: Column, max_width: int) -> tuple[Column, Column]:
    """Thumbnail size: width at most ``max_width``; never enlarged."""
    th = F.floor(h.cast("double") * (F.lit(float(max_width)) / w.cast("double"))).cast("int")
    return F.when(w <= max_width, w).otherwise(F.lit(max_width)), F.when(w <= max_width, h).otherwise(th)
