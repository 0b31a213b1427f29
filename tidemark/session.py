"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tidemark job relies on. Times are stored and compared in UTC;
# AQE re-plans joins and coalesces small shuffles at run time and splits
# skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with tidemark's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). Only a
    local-mode session without the setting gets a fresh private folder, so tests
    and single-machine runs work without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs")
    local = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for tables a job writes."""
    return os.path.join(checkpoint_root(spark), "tidemark", *parts)


def durable_folder(spark: SparkSession, *parts: str) -> str:
    """A folder that later applications with the same ``spark.checkpoint.dir`` find again.

    Spark gives each application its own subfolder for checkpoints; models and stream
    checkpoints have to outlive it, so they lie beside those subfolders.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(root, "tidemark", *parts)


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder unique to one run of ``job`` (its output tables and state)."""
    return workspace(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tidemark`` importable by Python workers (needed by pandas UDFs).

    Zips the installed package into the shared working folder once per Spark
    application and registers it with ``addPyFile``; executors fetch it from
    there.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = workspace(spark, "pyfiles")
    local = tempfile.mkdtemp(prefix="tidemark-pkg-")
    archive = os.path.join(local, "tidemark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("tidemark", os.path.relpath(full, package_dir)))
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    dest = jvm.org.apache.hadoop.fs.Path(os.path.join(target, f"tidemark-{uuid.uuid4().hex[:8]}.zip"))
    dest.getFileSystem(conf).copyFromLocalFile(True, True, jvm.org.apache.hadoop.fs.Path(archive), dest)
    spark.sparkContext.addPyFile(dest.toString())
    _SHIPPED.add(app)
