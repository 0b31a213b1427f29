"""Latest-per-key and top-k helpers.

"Newest" in serving queries means time descending with NULL times first and
ties to the higher id. As a max-ordering key that is
``struct(time IS NULL, time, id)``: ``max_by`` over it picks the newest row in
a partial (map-side) aggregate, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_key(time_col: str, id_col: str = "id") -> Column:
    """Ordering key whose maximum is the newest row."""
    return F.struct(F.col(time_col).isNull().alias("t_null"), F.col(time_col).alias("t"),
                    F.col(id_col).alias("i"))


def newest_order(time_col: str, id_col: str = "id") -> list[Column]:
    """Sort order listing newest rows first."""
    return [F.col(time_col).desc_nulls_first(), F.col(id_col).desc()]


def newest_per_key(df: DataFrame, keys: list[str], time_col: str, columns: list[str],
                   id_col: str = "id") -> DataFrame:
    """One row per key: ``columns`` of its newest row (partial aggregation)."""
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), newest_key(time_col, id_col))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, "_row.*")


def top_k_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int,
                  position: str = "position") -> DataFrame:
    """The first ``k`` rows of each key in ``order`` with a 1-based position.

    With ``k`` under Spark's window-group-limit threshold the optimizer inserts
    a partial limit before the shuffle, so each task ships at most ``k`` rows
    per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w))
              .filter(F.col(position) <= k)
              .withColumn(position, F.col(position).cast("int")))


def global_row_number(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """1-based row number over a total order without a single-task window.

    Sorts with range partitioning and stores the rows with the number of their sorted
    partition. Two separate sorts could cut the data at different values, so both the
    partition counts and the numbers within a partition are read from the stored rows.
    """
    from tidemark.sources.tables import materialize

    sorted_df = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "numbered")
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    local = sorted_df.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
                 .withColumn(name, (F.col("_off") + F.col("_rn")).cast("int"))
                 .drop("_pid", "_rn", "_off"))
