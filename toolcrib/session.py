"""Session helpers: a tuned SparkSession and a shared work folder.

Jobs that write (snapshots, rejects, stream sinks, checkpoints) put their files under
the folder the cluster names in ``spark.checkpoint.dir``. Only when that setting is
absent (a laptop or a test) do we create a private folder and set it.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "toolcrib",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time (all ledger times are UTC instants), AQE with partition
    coalescing and skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder.

    With a ``local`` master and no folder set, a private one is created. On a cluster
    a machine-local folder would lose files that other machines need, so there the
    setting must be given.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
    folder = tempfile.mkdtemp(prefix="toolcrib-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A path of its own for one run of ``job`` under the shared checkpoint folder.

    The folder may be any URI that Spark can write to; Spark creates it on first write.
    """
    return f"{ensure_checkpoint_dir(spark)}/toolcrib-runs/{job}-{uuid.uuid4().hex[:12]}"


def saved(table: DataFrame, job: str) -> DataFrame:
    """``table`` written to a run folder and read again, so that Spark plans its joins by the size it really has."""
    path = run_dir(table.sparkSession, job)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``toolcrib`` importable in Python workers (once per application).

    Operators that run Python in tasks pickle functions by reference to this package,
    so executors must be able to import it. The installed package is zipped into a
    temporary folder of the driver, from which ``addPyFile`` sends it to the executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="toolcrib-py-"), "toolcrib"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
