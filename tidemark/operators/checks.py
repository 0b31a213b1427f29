"""Data-quality checks.

A check returns the rows that violate it; an empty result means it passes. A
predicate that evaluates to NULL passes. Grouped checks aggregate partially
(map-side), so a hot group is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their count ``n``."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL passes)."""
    return df.filter(~predicate)


def check_range(df: DataFrame, column: str, min_value=None, max_value=None,
                inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside the optional bounds (NULL passes)."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return df.filter(bad)


def check_at_least_one(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Groups (every group is tested) with no non-null value; ``rows`` is the group size."""
    keys = by or []
    agg = df.groupBy(*keys).agg(F.count(F.col(column)).alias("_present"), F.count(F.lit(1)).alias("rows"))
    return agg.filter(F.col("_present") == 0).drop("_present")


def value_frequencies(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def check_same_frequencies(a: DataFrame, column: str, b: DataFrame, field: str | None = None) -> DataFrame:
    """(value, count) pairs found on one side only, tagged a_only / b_only."""
    fa = value_frequencies(a, column)
    fb = value_frequencies(b, field or column).withColumnRenamed(field or column, column)
    return (fa.subtract(fb).withColumn("side", F.lit("a_only"))
            .unionByName(fb.subtract(fa).withColumn("side", F.lit("b_only")))
            .select("side", column, "n"))


def _side_counts(a: DataFrame, b: DataFrame, by: list[str]) -> DataFrame:
    """Row counts of both tables per group (a missing side counts 0), in one aggregation."""
    tagged = (a.select(*by, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(*by, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    return tagged.groupBy(*by).agg(F.sum("_a").cast("long").alias("a"), F.sum("_b").cast("long").alias("b"))


def check_equal_rowcount(a: DataFrame, b: DataFrame, by: list[str]) -> DataFrame:
    """Groups whose row counts differ (a missing side counts 0), with ``diff``."""
    return (_side_counts(a, b, by).filter(F.col("a") != F.col("b"))
            .withColumn("diff", F.abs(F.col("a") - F.col("b"))))


def check_fewer_rows(a: DataFrame, b: DataFrame, by: list[str]) -> DataFrame:
    """Groups where ``a`` has at least as many rows as ``b``: excess, or 1 when equal."""
    return (_side_counts(a, b, by).filter(F.col("a") >= F.col("b"))
            .withColumn("excess", F.when(F.col("a") == F.col("b"), F.lit(1)).otherwise(F.col("a") - F.col("b"))))


def check_tables_equal(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """Set difference both ways (multiplicity ignored), tagged a_minus_b / b_minus_a."""
    pa, pb = a.select(*columns), b.select(*columns)
    return (pa.subtract(pb).withColumn("side", F.lit("a_minus_b"))
            .unionByName(pb.subtract(pa).withColumn("side", F.lit("b_minus_a")))
            .select("side", *columns))


def explode_copies(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """``count_col`` copies of every row, spread over tasks.

    A huge count is first split into chunk rows (repartitioned), each expanded
    to at most ``chunk`` copies, so no single row becomes one giant array.
    """
    pieces = F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk).cast("long"))
    split = (df.filter(F.col(count_col) > 0)
             .withColumn("_piece", F.explode(pieces))
             .repartition("_piece", *[c for c in df.columns if c != count_col]))
    size = F.least(F.lit(chunk), F.col(count_col) - F.col("_piece") * chunk)
    return (split.withColumn("_copy", F.explode(F.sequence(F.lit(1), size.cast("long"))))
            .drop("_piece", "_copy", count_col))


def check_disjoint_ranges(df: DataFrame, lower: str | Column, upper: str | Column, by: list[str],
                          gaps: str = "allowed", keep: list[str] | None = None,
                          zero_length: bool = False) -> DataFrame:
    """Rows whose range is inverted, NULL, or overlaps the next range of its group.

    A range whose ends are equal fails too, unless ``zero_length`` allows it.

    Within a group, rows are ordered by (lower, upper). ``gaps``: 'allowed'
    (upper <= next lower), 'not_allowed' (upper = next lower) or 'required'
    (upper < next lower). The last row of a group is only checked for itself.

    Identical ranges are counted first (a partial aggregate), so the ordered
    scan runs over distinct ranges only: of ``c`` copies, the first ``c - 1``
    are followed by an identical copy and the last by the next distinct range.
    """
    keep = keep or df.columns
    ranged = df.select(*by, *[c for c in keep if c not in by], _c(lower).alias("_lo"), _c(upper).alias("_hi"))
    extra = [c for c in keep if c not in by]
    copies = ranged.groupBy(*by, *extra, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy("_lo", "_hi")
    distinct_ranges = copies.groupBy(*by, "_lo", "_hi").agg(F.sum("_n").alias("_copies"))
    nxt = distinct_ranges.withColumn("_next", F.lead("_lo").over(w))
    tests = {"allowed": lambda hi, nx: hi <= nx, "not_allowed": lambda hi, nx: hi == nx,
             "required": lambda hi, nx: hi < nx}
    if gaps not in tests:
        raise ValueError("gaps must be allowed, not_allowed or required")
    ok = tests[gaps]
    own_bad = F.col("_lo").isNull() | F.col("_hi").isNull() | (F.col("_lo") > F.col("_hi"))
    if not zero_length:
        own_bad = own_bad | (F.col("_lo") == F.col("_hi"))
    self_bad = ~F.coalesce(ok(F.col("_hi"), F.col("_lo")), F.lit(True))
    last_bad = F.col("_next").isNotNull() & ~ok(F.col("_hi"), F.col("_next"))
    repeats_fail = F.when(self_bad, F.col("_copies") - 1).otherwise(F.lit(0))
    last_fails = F.when(last_bad, F.lit(1)).otherwise(F.lit(0))
    flags = nxt.select(*by, "_lo", "_hi", "_copies",
                       F.when(own_bad, F.col("_copies")).otherwise(repeats_fail + last_fails).alias("_fail"))
    # NULL ends and keys match themselves, so that their rows are reported.
    key = [*by, "_lo", "_hi"]
    found = flags.filter(F.col("_fail") > 0).select(*[F.col(c).alias(f"_key{k}") for k, c in enumerate(key)], "_fail")
    failing = copies.join(found, [F.col(c).eqNullSafe(F.col(f"_key{k}")) for k, c in enumerate(key)])
    # Failing copies are taken from the rows in the key's own order; with several distinct
    # rows per range the budget is spread over them in key order.
    budget = Window.partitionBy(*by, "_lo", "_hi").orderBy(*extra) if extra else None
    if budget is not None:
        before = F.coalesce(F.sum("_n").over(budget.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        failing = failing.withColumn("_n", F.greatest(F.lit(0), F.least(F.col("_n"), F.col("_fail") - before)))
    else:
        failing = failing.withColumn("_n", F.col("_fail"))
    return explode_copies(failing.select(*by, *extra, "_n"), "_n").select(*keep)


def check_forbidden_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct values of ``column`` found in a deny list (NULL never flagged)."""
    return df.select(F.col(column).alias("value")).filter(F.col("value").isin(values)).distinct()


def check_not_constant(df: DataFrame, column: str, by: list[str]) -> DataFrame:
    """Groups with exactly one distinct non-null value: that value and the row count.

    One distinct value means min = max, which partial aggregation computes
    without a distinct shuffle.
    """
    c = F.col(column)
    agg = df.groupBy(*by).agg(F.min(c).alias("_lo"), F.max(c).alias("_hi"), F.count(F.lit(1)).alias("rows"))
    return (agg.filter(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi")))
            .select(*by, F.col("_lo").alias(column), "rows"))


def check_not_empty_string(df: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Rows whose value is '' (after trimming ASCII spaces when ``trim``)."""
    c = F.col(column)
    return df.filter((F.trim(c) if trim else c) == "")


def check_references(child: DataFrame, column: str, parent: DataFrame, field: str,
                     child_where: Column | None = None, parent_where: Column | None = None) -> DataFrame:
    """Child rows with a non-null key that has no parent row; repeats all appear."""
    kids = child.filter(F.col(column).isNotNull())
    if child_where is not None:
        kids = kids.filter(child_where)
    parents = parent if parent_where is None else parent.filter(parent_where)
    keys = parents.select(F.col(field).alias("_parent_key"))
    return kids.join(keys, kids[column] == keys["_parent_key"], "left_anti")


def check_not_null_share(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                         by: list[str] | None = None) -> DataFrame:
    """Groups whose share of non-null values lies outside [at_least, at_most]."""
    keys = by or []
    share = (F.count(F.col(column)) / F.count(F.lit(1))).cast("double")
    agg = df.groupBy(*keys).agg(share.alias("share"))
    return agg.filter((F.col("share") < at_least) | (F.col("share") > at_most))


def recency_threshold(as_of: Column, n: int, unit: str = "day") -> Column:
    """``as_of`` minus ``n`` units ('minute', 'hour', 'day', 'week', 'month' or 'year')."""
    if unit == "week":
        n, unit = n * 7, "day"
    parts = {"minute": "mins", "hour": "hours", "day": "days", "month": "months", "year": "years"}
    if unit not in parts:
        raise ValueError(f"unknown unit {unit!r}")
    return as_of - F.make_interval(**{parts[unit]: F.lit(n)})


def check_recency(df: DataFrame, field: str, threshold: Column, by: list[str] | None = None,
                  name: str = "last_value") -> DataFrame:
    """Groups whose newest ``field`` is older than ``threshold``."""
    keys = by or []
    agg = df.groupBy(*keys).agg(F.max(field).alias(name))
    return agg.filter(F.col(name) < threshold)


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Composite keys that occur more than once, with their count ``n``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


_UNIT_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def check_sequential(df: DataFrame, column: str, by: list[str], step: int = 1, unit: str | None = None) -> DataFrame:
    """Values that are not the previous value + ``step`` within their group.

    Returns ``by``, the value and ``previous_<column>``; the first value of a
    group is never flagged. Integers compare directly; dates and timestamps
    compare in ``unit`` steps ('day' for dates; 'second', 'minute', 'hour' or
    'day' for timestamps), counted from the epoch.

    The ordered scan is never done over a whole group. Distinct values are
    counted per key; a repeat flags each extra copy against itself. A gap can
    only start at a value whose predecessor ``v - step`` is absent; pairing
    each gap start with the end of the run before it needs only the run
    boundaries, which are as few as the gaps.
    """
    kind = dict(df.dtypes)[column]
    if unit is not None or kind in ("date", "timestamp", "timestamp_ntz"):
        return _check_sequential_times(df, column, by, step, unit or "day", kind)
    c = F.col(column)
    prev_name = f"previous_{column}"
    counts = df.groupBy(*by, column).agg(F.count(F.lit(1)).alias("_copies"))
    repeats = (counts.filter(F.col("_copies") > 1)
               .select(*by, column, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_k"))
               .select(*by, column, c.alias(prev_name)))
    values = counts.select(*by, column)
    before = values.select(*by, (c + step).alias(column), F.lit(True).alias("_has_prev"))
    after = values.select(*by, (c - step).alias(column), F.lit(True).alias("_has_next"))
    marked = (values.join(before, [*by, column], "left").join(after, [*by, column], "left"))
    starts = marked.filter(F.col("_has_prev").isNull()).select(*by, c.alias("_v"), F.lit(0).alias("_kind"))
    ends = marked.filter(F.col("_has_next").isNull()).select(*by, c.alias("_v"), F.lit(1).alias("_kind"))
    w = Window.partitionBy(*by).orderBy("_v", "_kind")
    bounds = (starts.unionByName(ends)
              .withColumn("_prev_end", F.last(F.when(F.col("_kind") == 1, F.col("_v")), ignorenulls=True)
                          .over(w.rowsBetween(Window.unboundedPreceding, -1))))
    gaps = (bounds.filter((F.col("_kind") == 0) & F.col("_prev_end").isNotNull())
            .select(*by, F.col("_v").alias(column), F.col("_prev_end").alias(prev_name)))
    return gaps.unionByName(repeats)


def _check_sequential_times(df: DataFrame, column: str, by: list[str], step: int, unit: str, kind: str) -> DataFrame:
    """``check_sequential`` for dates (days since the epoch) and timestamps (microseconds)."""
    if kind == "date":
        if unit != "day":
            raise ValueError("dates step in days")
        as_int, int_step = F.unix_date(F.col(column)).cast("long"), step

        def back(c):
            return F.date_from_unix_date(c.cast("int"))
    else:
        as_int, int_step = F.unix_micros(F.col(column)), step * _UNIT_MICROS[unit]

        def back(c):
            return F.timestamp_micros(c)
    flagged = check_sequential(df.select(*by, as_int.alias("_v")), "_v", by, int_step)
    return flagged.select(*by, back(F.col("_v")).alias(column), back(F.col("previous__v")).alias(f"previous_{column}"))
