"""Reading stored tables and writing new table versions.

Stored tables are Parquet. A job never overwrites the table it reads: it
writes a new version folder and later readers pick the newest complete one
(Spark marks a finished write with ``_SUCCESS``). Re-running a job writes
another version with the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


# Tables that jobs maintain, with the name their versions have in a warehouse.
MAINTAINED = {
    "watchlist": "watchlist",
    "daily_summary": "daily_stock_summary",
    "headline_scores": "sentiment_scores",
    "learned_scores": "sentiment_nn_scores",
    "price_forecasts": "price_predictions",
    "direction_calls": "price_direction_predictions",
    "analyst_reports": "llm_reports",
    "gold_history": "gold_history",
}
BRONZE = "stock_prices"


class Tables:
    """Lazy access to the stored tables under one folder.

    With a ``warehouse``, a table that earlier jobs maintained there is read from its newest
    version. Bronze ticks keep arriving in the folder, so they are what the last purge kept
    and every tick ingested since.
    """

    def __init__(self, spark: SparkSession, root: str, warehouse: str | None = None):
        self.spark = spark
        self.root = root
        self.warehouse = warehouse

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        stored = self.stored_version(name)
        if stored is None:
            return read_table(self.spark, self.root, name)
        kept = self.spark.read.schema(TABLES[name]).parquet(stored)
        if name != "price_ticks":
            return kept
        newest = kept.agg({"ingested_at": "max"}).first()[0]
        arrived = read_table(self.spark, self.root, name)
        if newest is None:
            return kept.unionByName(arrived.join(kept.select("id"), "id", "left_anti"))
        # Around the newest tick, and without a time, a tick may be among those kept already.
        sure = F.coalesce(F.col("ingested_at") > F.lit(newest), F.lit(False))
        recent = arrived_since(arrived, newest)
        held = arrived_since(kept, newest).select("id")
        return kept.unionByName(recent.filter(sure)).unionByName(recent.filter(~sure).join(held, "id", "left_anti").select(kept.columns))

    def stored_version(self, name: str) -> str | None:
        """Path of the newest version of table ``name`` in the warehouse, or None."""
        stored = BRONZE if name == "price_ticks" else MAINTAINED.get(name)
        return current_version(self.spark, self.warehouse, stored) if self.warehouse and stored else None


def arrived_since(ticks: DataFrame, newest: dt.datetime, grace: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Ticks ingested after ``newest``, those up to ``grace`` before it, as writers may lag, and those without a time."""
    return ticks.filter(F.col("ingested_at").isNull() | (F.col("ingested_at") >= F.lit(newest - grace)))


_VERSION = re.compile(r"^v(\d{6})-[0-9a-f]+$")


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem for ``path`` (local, HDFS or object store alike)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if _VERSION.match(name) and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def write_version(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of table ``name`` under ``base``; return its path.

    Version folders sort by a counter; the write is complete once Spark has
    written ``_SUCCESS``. Readers that run meanwhile keep seeing the previous
    version.
    """
    folder = os.path.join(base, name)
    existing = _versions(df.sparkSession, folder)
    number = int(_VERSION.match(existing[-1]).group(1)) + 1 if existing else 1
    path = os.path.join(folder, f"v{number:06d}-{uuid.uuid4().hex[:8]}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_version(spark: SparkSession, base: str, name: str) -> str | None:
    """Path of the newest complete version of table ``name``, or None."""
    versions = _versions(spark, os.path.join(base, name))
    return os.path.join(base, name, versions[-1]) if versions else None


def read_current(spark: SparkSession, base: str, name: str) -> DataFrame:
    path = current_version(spark, base, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has no version under {base}")
    return spark.read.parquet(path)


def append_results(df: DataFrame, base: str, name: str, as_of, first_id: int, time_column: str,
                   model: str | None = None) -> str:
    """Append result rows to a log, stamping unique ``id`` values from ``first_id``, the run
    time in ``time_column`` and, when given, a ``model`` tag; creates the log if absent."""
    from pyspark.sql import functions as F

    stamped = df.select((F.lit(first_id) + F.monotonically_increasing_id()).alias("id"), "*",
                        as_of.cast("timestamp").alias(time_column))
    if model is not None:
        stamped = stamped.withColumn("model", F.lit(model))
    return append_rows(stamped, base, name)


def append_rows(df: DataFrame, base: str, name: str) -> str:
    """Append rows to a result log stored under ``base/name`` and return its path."""
    path = os.path.join(base, name)
    df.write.mode("append").parquet(path)
    return path


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but in one job with columnar files
    (``checkpoint()`` computes the plan twice unless it is cached). The folder
    is in the cluster's shared checkpoint location, so lost executors do not
    lose it.
    """
    from tidemark.session import workspace

    spark = df.sparkSession
    path = workspace(spark, "stages", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def stored_table(df: DataFrame, name: str = "stage") -> Iterator[DataFrame]:
    """``df`` written once as by ``materialize``, for use within a ``with`` block, which deletes its files at the end."""
    from tidemark.session import workspace

    spark = df.sparkSession
    path = workspace(spark, "stages", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        fs, folder = hadoop_fs(spark, path)
        fs.delete(folder, True)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    num_partitions: int = 64) -> DataFrame:
    """Read a database table in parallel over JDBC.

    With ``partition_column`` (an increasing numeric column such as ``id``) and
    its bounds, the scan is split into ``num_partitions`` range queries instead
    of one task reading the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("partitioned JDBC reads need lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.load()


def overwrite_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a database table's rows and keep its definition (truncate, then bulk insert)."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table) \
        .option("truncate", "true")
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
