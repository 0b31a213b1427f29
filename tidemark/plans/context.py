"""Run time and output folder shared by the jobs of one run."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import MICROS_PER_DAY
from tidemark.session import durable_folder, run_folder, workspace
from tidemark.sources.tables import (MAINTAINED, Tables, append_results, arrived_since, current_version, hadoop_fs, table_path,
                                     write_version)

RUN_TIME_CONF = "tidemark.run_time"
OUTPUT_CONF = "tidemark.output_dir"
SILVER = "stock_prices_silver"


_REPLAY_TIMES: dict[tuple, dt.datetime] = {}


def replay_time(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """Run time of a replay over stored tables.

    A nightly run happens after the trading day it processes. Unless
    ``tidemark.run_time`` is set, the run time is the UTC midnight that ends the
    day of the newest stored tick. The scalar is computed once per version of
    the tick table and Spark application; scheduled
    runs pass ``as_of`` or set ``tidemark.run_time`` and scan nothing.
    """
    configured = spark.conf.get(RUN_TIME_CONF, None)
    if configured:
        return dt.datetime.fromisoformat(configured).replace(tzinfo=None)
    path = table_path(tables_dir, "price_ticks")
    key = (spark.sparkContext.applicationId, path, *folder_state(spark, path))
    if key not in _REPLAY_TIMES:
        ticks = Tables(spark, tables_dir).price_ticks
        day = ticks.agg(F.floor(F.max(F.unix_micros("event_time")) / MICROS_PER_DAY).alias("d")).first()["d"]
        if day is None:
            return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        _REPLAY_TIMES[key] = dt.datetime(1970, 1, 1) + dt.timedelta(days=int(day) + 1)
    return _REPLAY_TIMES[key]


class Run:
    """The tables, run time and output folder of one job run.

    Tables a job writes go under ``output_dir``: the ``tidemark.output_dir``
    setting when present (the warehouse of a scheduled run), else a fresh
    folder under the shared checkpoint root, so separate replays never mix.
    In a warehouse every job reads the tables as earlier jobs left them, in
    this application or an earlier one.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None,
                 output_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        if isinstance(as_of, str):
            as_of = dt.datetime.fromisoformat(as_of).replace(tzinfo=None)
        self._as_of = as_of
        self.warehouse = output_dir or spark.conf.get(OUTPUT_CONF, None)
        self.output_dir = self.warehouse or run_folder(spark, "tables")
        self.tables = Tables(spark, tables_dir, self.warehouse)

    @property
    def as_of(self) -> dt.datetime:
        """Run time (UTC, naive); derived from the stored ticks on first use if not given."""
        if self._as_of is None:
            self._as_of = replay_time(self.spark, self.tables_dir)
        return self._as_of

    def silver(self, keep_seq: bool = False) -> DataFrame:
        """The silver ticks of these tables: the stored silver if it was built from the
        current bronze ticks, else built and stored now."""
        base, state = self._silver_store()
        found = current_version(self.spark, base, SILVER)
        if found is None or not self._built_from(found, state):
            found = self.build_silver()
        return self.spark.read.parquet(found).drop(*([] if keep_seq else ["seq"]))

    def build_silver(self, anew: bool = False) -> str:
        """Refine the bronze ticks into a new version of the silver table; return its path.

        In a warehouse only ticks that arrived since the last version are refined, unless ``anew``.
        """
        from tidemark.operators.ticks import extend_silver, silver_ticks
        found = current_version(self.spark, self.warehouse, SILVER) if self.warehouse and not anew else None
        if found:
            stored = self.spark.read.parquet(found)
            newest = stored.agg(F.max("ingested_at")).first()[0]
            if newest is not None:
                return self.store_silver(extend_silver(stored, arrived_since(self.tables.price_ticks, newest), self.as_of_col))
        return self.store_silver(silver_ticks(self.tables.price_ticks, self.as_of_col, keep_seq=True))

    def store_silver(self, silver: DataFrame) -> str:
        """Store ``silver`` as the refinement of the current bronze ticks; return its path."""
        base, state = self._silver_store()
        path = write_version(silver, base, SILVER)
        fs, marker = hadoop_fs(self.spark, f"{path}/_bronze-{state}")
        fs.createNewFile(marker)
        return path

    def _built_from(self, silver: str, state: str) -> bool:
        fs, marker = hadoop_fs(self.spark, f"{silver}/_bronze-{state}")
        return fs.exists(marker)

    def _silver_store(self) -> tuple[str, str]:
        """Folder of the silver table and a key of the bronze ticks it has to come from."""
        path = table_path(self.tables_dir, "price_ticks")
        state = content_key(path, *folder_state(self.spark, path), self.tables.stored_version("price_ticks"))
        return self.warehouse or workspace(self.spark, "silver", content_key(state, self.as_of)), state

    def append(self, name: str, rows: DataFrame, time_column: str) -> None:
        """Append result rows to log ``name`` with new ids and the run time.

        The log's first version takes over the rows stored so far; later runs only add files.
        Columns that ``rows`` lacks are null.
        """
        log = self.tables[name]
        last = log.agg(F.max("id")).first()[0] or 0
        path = self.tables.stored_version(name) or write_version(log, self.output_dir, MAINTAINED[name])
        filled = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                               for f in log.schema if f.name not in ("id", time_column)],
                             *[c for c in rows.columns if c not in log.columns])
        append_results(filled, *path.rsplit("/", 1), self.as_of_col, last + 1, time_column)

    def model_folder(self, name: str) -> str:
        """Where the model ``name`` trained on these tables is kept across applications."""
        folder = f"{name}-{content_key(table_path(self.tables_dir, ''))}"
        return f"{self.warehouse}/models/{folder}" if self.warehouse else durable_folder(self.spark, "models", folder)

    @property
    def as_of_col(self) -> Column:
        """Run time as a UTC timestamp literal."""
        return F.timestamp_micros(F.lit(_micros(self.as_of)))

    @property
    def run_date(self) -> dt.date:
        """The trading day the run processes: the UTC day before the run time."""
        return (self.as_of - dt.timedelta(microseconds=1)).date()


def folder_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Modification time, files and bytes of a table; new files in subfolders change it too."""
    fs, jpath = hadoop_fs(spark, path)
    held = fs.getContentSummary(jpath)
    return fs.getFileStatus(jpath).getModificationTime(), held.getFileCount(), held.getLength()


def content_key(*parts) -> str:
    """Short name for a folder that belongs to exactly these values."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def _micros(t: dt.datetime) -> int:
    delta = t - dt.datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
