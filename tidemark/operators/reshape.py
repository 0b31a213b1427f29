"""Reshaping: unions over differing schemas, deduplication, pivots, spines."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Callable
import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.ordering import global_row_number


def union_tables(named: dict[str, DataFrame], include: list[str] | None = None,
                 exclude: list[str] | None = None, casts: dict[str, str] | None = None,
                 source_column: str | None = "source_table", where: Column | None = None) -> DataFrame:
    """UNION ALL over the superset of columns, in first-seen order.

    A column missing from a table is NULL for its rows; the first table that
    has a column decides its type. ``include`` / ``exclude`` (case-insensitive,
    mutually exclusive) pick columns; ``casts`` forces types; ``source_column``
    names the table each row came from.
    """
    if include and exclude:
        raise ValueError("include and exclude are mutually exclusive")
    inc = {c.lower() for c in include or []}
    exc = {c.lower() for c in exclude or []}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for df in named.values():
        for field in df.schema.fields:
            key = field.name.lower()
            if (inc and key not in inc) or key in exc or key in types:
                continue
            order.append(field.name)
            types[key] = field.dataType
    casts = {k.lower(): v for k, v in (casts or {}).items()}
    parts = []
    for name, df in named.items():
        present = {f.name.lower(): f.name for f in df.schema.fields}
        cols = []
        if source_column:
            cols.append(F.lit(name).alias(source_column))
        for col in order:
            key = col.lower()
            target = casts.get(key, types[key])
            if key in present:
                cols.append(F.col(present[key]).cast(target).alias(col))
            else:
                cols.append(F.lit(None).cast(target).alias(col))
        part = df.select(*cols)
        parts.append(part if where is None else part.filter(where))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def match_names(names: list[str], pattern: str = "%", exclude: str | None = None) -> list[str]:
    """Names matching a case-insensitive SQL LIKE pattern and not ``exclude``, sorted.

    ``%`` matches any run of characters and ``_`` one character, so a prefix
    search is ``'prefix%'``.
    """
    def to_glob(p: str) -> str:
        return p.lower().replace("*", "[*]").replace("?", "[?]").replace("%", "*").replace("_", "?")

    keep = [n for n in names if fnmatch.fnmatchcase(n.lower(), to_glob(pattern))]
    if exclude:
        keep = [n for n in keep if not fnmatch.fnmatchcase(n.lower(), to_glob(exclude))]
    return sorted(keep)


def matching_tables(spark: SparkSession, pattern: str = "%", exclude: str | None = None,
                    database: str | None = None) -> list[str]:
    """Catalog tables and views whose names match a case-insensitive SQL LIKE pattern."""
    return match_names([t.name for t in spark.catalog.listTables(database)], pattern, exclude)


def union_matching_tables(spark: SparkSession, pattern: str = "%", exclude: str | None = None,
                          database: str | None = None, database_pattern: str | None = None,
                          **union_kw) -> DataFrame:
    """The ``union_tables`` of every catalog table matching ``pattern``.

    ``database_pattern`` (case-insensitive LIKE) searches every matching
    database; the source column then holds ``database.table``.
    """
    if database_pattern is None:
        names = matching_tables(spark, pattern, exclude, database)
        prefix = f"{database}." if database else ""
        found = {n: spark.table(prefix + n) for n in names}
    else:
        glob = database_pattern.lower().replace("%", "*").replace("_", "?")
        databases = [d.name for d in spark.catalog.listDatabases() if fnmatch.fnmatchcase(d.name.lower(), glob)]
        found = {}
        for db in sorted(databases):
            # Temporary views show up in every database listing; only the database's own tables count.
            own = [t.name for t in spark.catalog.listTables(db) if not t.isTemporary]
            for n in match_names(own, pattern, exclude):
                found[f"{db}.{n}"] = spark.table(f"{db}.{n}")
    if not found:
        raise ValueError(f"no table matches {pattern!r}")
    return union_tables(found, **union_kw)


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column], salt_buckets: int = 16) -> DataFrame:
    """First row of each group in ``order_by`` order.

    Two steps keep a huge group out of a single task: the winner of each
    (group, hash bucket of the row) is found first, then the winner among at
    most ``salt_buckets`` candidates per group. NULL keys form groups of their
    own (the window compares keys null-safely).
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    first = Window.partitionBy(*partition_by, "_salt").orderBy(*order_by)
    winners = (df.withColumn("_salt", salt).withColumn("_rn", F.row_number().over(first))
               .filter(F.col("_rn") == 1).drop("_rn", "_salt"))
    final = Window.partitionBy(*partition_by).orderBy(*order_by)
    return winners.withColumn("_rn", F.row_number().over(final)).filter(F.col("_rn") == 1).drop("_rn")


def pivot_values(df: DataFrame, by: list[str], column: str, values: list, agg: str = "sum",
                 then=1, otherwise=0, prefix: str = "", suffix: str = "", names: list[str] | None = None,
                 compare: Callable[[Column, Column], Column] = operator.eq, distinct: bool = False) -> DataFrame:
    """One conditional aggregate per listed value: ``agg(when(compare(column, v), then) else otherwise)``.

    Absent cells are ``otherwise`` (0; None leaves them out of the aggregate), not NULL as with
    ``groupBy().pivot()``. With ``distinct`` each different value counts once (sum and count).
    """
    fn = getattr(F, f"{agg}_distinct" if distinct else agg)
    labels = names or [f"{prefix}{v}{suffix}" for v in values]
    cols = [fn(F.when(compare(F.col(column), F.lit(v)), then if isinstance(then, Column) else F.lit(then))
               .otherwise(F.lit(otherwise))).alias(label) for v, label in zip(values, labels)]
    return df.groupBy(*by).agg(*cols)


def unpivot_columns(df: DataFrame, keep: list[str], remove: list[str] | None = None, cast_to: str = "string",
                    field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Turn every column not in ``keep`` (nor ``remove``) into (field, value) rows; NULLs kept."""
    drop = set(keep) | set(remove or [])
    fields = [c for c in df.columns if c not in drop]
    cast = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in fields])
    return cast.unpivot(keep, fields, field_name, value_name)


def date_spine(spark: SparkSession, start: dt.date | dt.datetime, end: dt.date | dt.datetime,
               unit: str = "day", name: str = "date_day") -> DataFrame:
    """One row per period from ``start`` up to but excluding ``end``.

    Hours are UTC timestamps, all other units dates. Built with ``spark.range``, so it is
    distributed and needs no driver-side list.
    """
    if unit == "hour":
        first, last = (int(dt.datetime(*t.timetuple()[:6], tzinfo=dt.timezone.utc).timestamp()) for t in (start, end))
        return spark.range(first, last, 3600).select(F.timestamp_seconds("id").alias(name))
    first, last = (t.date() if isinstance(t, dt.datetime) else t for t in (start, end))
    days, months = {"day": 1, "week": 7}.get(unit), {"month": 1, "quarter": 3, "year": 12}.get(unit)
    if days:
        return spark.range(0, max((last - first).days, 0), days).select(
            F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))
    if not months:
        raise ValueError("unit must be hour, day, week, month, quarter or year")
    span = (last.year - first.year) * 12 + last.month - first.month + 1
    spine = spark.range(0, max(span, 0), months).select(F.add_months(F.lit(first), F.col("id").cast("int")).alias(name))
    return spine.filter(F.col(name) < F.lit(last))


def number_series(spark: SparkSession, n: int, name: str = "generated_number") -> DataFrame:
    """Integers 1..n."""
    if n <= 0:
        raise ValueError("n must be positive")
    return spark.range(1, n + 1).select(F.col("id").alias(name))


def column_values(df: DataFrame, column: str, max_records: int | None = None,
                  where: Column | None = None, order_by: str = "frequency") -> DataFrame:
    """Distinct values of ``column`` with their row counts and a 1-based ``position``.

    ``order_by='frequency'`` lists the most frequent first (ties by value,
    NULL last); ``'value'`` lists values in ascending order, NULL last. NULL is
    one value.
    """
    src = df if where is None else df.filter(where)
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    if order_by == "frequency":
        order = [F.col("rows").desc(), F.col(column).asc_nulls_last()]
    elif order_by == "value":
        order = [F.col(column).asc_nulls_last()]
    else:
        raise ValueError("order_by must be 'frequency' or 'value'")
    if max_records is not None:
        limited = counts.orderBy(*order).limit(max_records)
        return limited.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return global_row_number(counts, order, "position")


def select_except(df: DataFrame, exclude: list[str], prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns except a case-insensitive list, optionally renamed."""
    drop = {c.lower() for c in exclude}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in drop])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column; other columns unchanged."""
    cols = [F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)
