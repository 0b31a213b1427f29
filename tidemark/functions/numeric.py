"""Exact decimal arithmetic with half-up rounding.

Spark rounds decimals half up. An average of decimals is computed as an exact
quotient rounded to a few more places, and rounding that again can move a value
across a half-way point when the group is large. ``mean_half_up`` avoids the
double rounding: it divides the exact sum by the count with integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def mean_half_up(column: str, places: int, precision: int = 12) -> Column:
    """Aggregate: mean of non-null ``column`` rounded half up to ``places``.

    Uses ``sign(s) * floor((2*|s|*10^p + n) / (2n)) / 10^p`` where ``s`` is the
    exact decimal sum and ``n`` the count, so the result is exact for any group
    size. NULL when the group has no non-null value.
    """
    c = _name(column)
    scale = 10 ** places
    expr = (
        f"CASE WHEN count({c}) = 0 THEN NULL ELSE "
        f"CAST(CAST(sign(sum({c})) AS DECIMAL(1,0)) * "
        f"CAST((abs(sum({c})) * {scale} * 2 + count({c})) div (2 * count({c})) AS DECIMAL(38,0)) "
        f"/ {scale} AS DECIMAL({precision},{places})) END"
    )
    return F.expr(expr)


def round_to(col: Column, places: int, precision: int = 12) -> Column:
    """Round half up to ``decimal(precision, places)``; null where the number does not fit."""
    return F.round(col, places).try_cast(f"decimal({precision},{places})")


def nan_to_null(col: Column) -> Column:
    """NULL for NaN doubles (and NULL), else the value."""
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def double_to_decimal(col: Column, places: int = 4, precision: int = 12) -> Column:
    """Round a double half up at its shortest decimal text; NaN and +-Inf become NULL."""
    finite = col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
    return F.when(finite, F.round(col, places).try_cast(f"decimal({precision},{places})"))


def safe_sum(*cols: str | Column) -> Column:
    """Sum treating NULL as 0."""
    out = None
    for c in cols:
        term = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))
        out = term if out is None else out + term
    return out


def safe_difference(*cols: str | Column) -> Column:
    """Left-to-right difference treating NULL as 0."""
    out = None
    for c in cols:
        term = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))
        out = term if out is None else out - term
    return out


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def width_bucket_exact(col: Column, low, high, buckets: int) -> Column:
    """Equal-width bucket number in decimal arithmetic.

    0 below ``low``, ``buckets + 1`` at or above ``high``; a value on an inner
    edge goes to the upper bucket. NULL stays NULL.
    """
    lo = F.lit(low).cast("decimal(20,6)")
    hi = F.lit(high).cast("decimal(20,6)")
    inner = F.floor((col - lo) * F.lit(buckets) / (hi - lo)) + 1
    return (F.when(col.isNull(), F.lit(None))
            .when(col < lo, F.lit(0))
            .when(col >= hi, F.lit(buckets + 1))
            .otherwise(inner)).cast("long")


EARTH_RADIUS_MILES = 3961.0  # radius the distance formula uses, in miles
KM_PER_MILE = 1.60934


def haversine_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                       unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))
    if unit == "mi":
        return miles
    if unit == "km":
        return miles * KM_PER_MILE
    raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
