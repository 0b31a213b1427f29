"""Daily bars, the daily summary table and its performance marts.

The daily summary holds one row per (symbol, trading date); it is small next
to the tick tables (symbols x days), so its per-symbol windows are bounded by
the calendar, not by data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import double_to_decimal, mean_half_up, nan_to_null, round_to, width_bucket_exact
from tidemark.functions.text import surrogate_key
from tidemark.functions.timecols import is_weekday, utc_date

DAILY_COLUMNS = ["id", "symbol", "date", "open", "high", "low", "close", "volume", "daily_return",
                 "created_at"]


def active_symbols(watchlist: DataFrame) -> DataFrame:
    """Watchlist rows with is_active true (NULL and false are excluded)."""
    return watchlist.filter(F.col("is_active") == F.lit(True)).select("symbol", "company", "sector")


def _daily_values(return_type: str) -> list[Column]:
    """The numbers of a daily row from those of a day bar.

    Prices are rounded half up to 4 places (NaN becomes NULL); the return is
    intraday, (close - open) / open * 100, from unrounded values.
    """
    o, c = F.col("open"), F.col("close")
    finite = o.isNotNull() & c.isNotNull() & ~F.isnan(o) & ~F.isnan(c) & (o != 0)
    ret = F.when(finite, F.round((c - o) / o * 100, 4).try_cast(return_type))
    prices = [double_to_decimal(F.col(name)).alias(name) for name in ("open", "high", "low", "close")]
    return [*prices, F.col("volume"), ret.alias("daily_return")]


def daily_bars(bars: DataFrame, watchlist: DataFrame, run_date: dt.date) -> DataFrame:
    """Latest day bar per active symbol on or before ``run_date``, as a daily row.

    See ``_daily_values`` for its numbers.
    """
    day_bars = bars.filter((F.col("bar_interval") == "1d") & (utc_date("bar_time") <= F.lit(run_date)))
    latest = (day_bars.groupBy("symbol")
              .agg(F.max_by(F.struct("open", "high", "low", "close", "volume"), F.col("bar_time")).alias("_b"))
              .select("symbol", "_b.*"))
    active = active_symbols(watchlist).select("symbol")
    return latest.join(active, "symbol", "left_semi").select("symbol", F.lit(run_date).alias("date"), *_daily_values("decimal(8,4)"))


RULES = [
    ("close_not_positive", lambda: F.col("close") <= 0),
    ("high_below_low", lambda: F.col("high") < F.col("low")),
    ("return_over_50", lambda: F.abs(F.col("daily_return")) > 50),
    ("zero_volume", lambda: F.col("volume") == 0),
]


def _broken_rules() -> Column:
    """Names of the rules a row breaks; a comparison with NULL breaks nothing."""
    return F.array_compact(F.array(*[F.when(test(), F.lit(name)) for name, test in RULES]))


def daily_rule_violations(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (row, broken rule)."""
    return rows.select(*keys, F.explode(_broken_rules()).alias("rule"))


def missing_daily_rows(bars: DataFrame, watchlist: DataFrame, current: DataFrame, until: dt.date) -> DataFrame:
    """A row for each active symbol's day bar up to ``until`` whose date the daily summary lacks.

    ``broken_rules`` names the load rules a row breaks and ``loaded`` tells that there are none.
    The latest bar of a UTC date counts; of bars at the same time that with the highest volume,
    then close, open, high and low, where null and NaN are lowest.
    """
    order = F.struct("bar_time", "volume", *[nan_to_null(F.col(c)).alias(c) for c in ("close", "open", "high", "low")])
    wanted = (bars.filter(F.col("bar_interval") == "1d").withColumn("date", utc_date("bar_time")).filter(F.col("date") <= F.lit(until))
              .join(active_symbols(watchlist).select("symbol"), "symbol", "left_semi")
              .join(current.select("symbol", "date"), ["symbol", "date"], "left_anti"))
    latest = (wanted.groupBy("symbol", "date")
              .agg(F.max_by(F.struct("open", "high", "low", "close", "volume"), order).alias("_b")).select("symbol", "date", "_b.*"))
    rows = latest.select("symbol", "date", *_daily_values("decimal(22,4)"))
    return (rows.withColumn("broken_rules", F.array_join(F.array_sort(_broken_rules()), ","))
            .withColumn("loaded", F.col("broken_rules") == ""))


def upsert_daily(current: DataFrame, incoming: DataFrame, created_at: Column,
                 update_columns: tuple[str, ...] = ("close", "volume", "daily_return")) -> DataFrame:
    """Insert new (symbol, date) rows; on a present key update only ``update_columns``.

    New rows get fresh unique ids above the current maximum and ``created_at``.
    Running it again with the same incoming rows changes nothing.
    """
    max_id = current.agg(F.max("id")).first()[0] or 0
    value_cols = [c for c in DAILY_COLUMNS if c not in ("id", "symbol", "date", "created_at")]
    inc = incoming.select("symbol", "date", F.lit(True).alias("_inc"),
                          *[F.col(c).alias(f"_in_{c}") for c in value_cols])
    cur = current.select(*DAILY_COLUMNS, F.lit(True).alias("_cur"))
    joined = cur.join(inc, ["symbol", "date"], "full_outer")
    present = F.col("_cur").isNotNull()
    arriving = F.col("_inc").isNotNull()
    out = []
    for name in DAILY_COLUMNS:
        if name in ("symbol", "date"):
            out.append(F.col(name))
        elif name == "id":
            out.append(F.when(present, F.col("id"))
                       .otherwise(F.lit(max_id + 1) + F.monotonically_increasing_id()).alias("id"))
        elif name == "created_at":
            out.append(F.when(present, F.col("created_at")).otherwise(created_at).alias("created_at"))
        elif name in update_columns:
            out.append(F.when(arriving, F.col(f"_in_{name}")).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.when(present, F.col(name)).otherwise(F.col(f"_in_{name}")).alias(name))
    return joined.select(*out)


def day_category(ret: Column) -> Column:
    """strong_up > 2, up > 0, flat = 0, down > -2, else strong_down (NULL included)."""
    return (F.when(ret > 2, "strong_up").when(ret > 0, "up").when(ret == 0, "flat")
            .when(ret > -2, "down").otherwise("strong_down"))


def stage_daily(daily: DataFrame) -> DataFrame:
    """Daily rows with their day category."""
    return daily.select("id", "symbol", "date", "open", "high", "low", "close", "volume", "daily_return",
                        day_category(F.col("daily_return")).alias("day_category"))


def stock_performance(staged: DataFrame) -> DataFrame:
    """Fact table: staged rows plus running return, 5-day mean and volatility, daily rank."""
    by_symbol = Window.partitionBy("symbol").orderBy("date")
    last5 = by_symbol.rowsBetween(-4, 0)
    by_date = Window.partitionBy("date").orderBy(F.col("daily_return").desc_nulls_first())
    return staged.select(
        "symbol", "date", "open", "high", "low", "close", "volume", "daily_return", "day_category",
        F.sum("daily_return").over(by_symbol.rowsBetween(Window.unboundedPreceding, 0))
         .cast("decimal(18,4)").alias("cumulative_return"),
        F.avg(F.col("daily_return").cast("double")).over(last5).alias("avg_return_5d"),
        F.stddev_samp("daily_return").over(last5).cast("double").alias("volatility_5d"),
        F.rank().over(by_date).cast("long").alias("daily_rank"))


def symbol_stats(daily: DataFrame) -> DataFrame:
    """Per-symbol dimension: day counts, mean/best/worst/total return, volatility."""
    r = F.col("daily_return")
    return (daily.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("total_days"),
                 mean_half_up("daily_return", 4).alias("avg_daily_return"),
                 F.max(r).cast("decimal(12,4)").alias("best_day"),
                 F.min(r).cast("decimal(12,4)").alias("worst_day"),
                 F.sum(r).cast("decimal(12,4)").alias("total_return"),
                 F.coalesce(round_to(F.stddev_samp(r).cast("double"), 4), F.lit(0).cast("decimal(12,4)"))
                  .alias("volatility"),
                 F.count_if(r > 0).alias("positive_days"),
                 F.count_if(r < 0).alias("negative_days"),
                 F.max("date").alias("last_updated")))


def best_worst_movers(daily: DataFrame) -> DataFrame:
    """Per date: highest and lowest return, ties to the first symbol (binary order)."""
    rows = daily.filter(F.col("daily_return").isNotNull())
    pick = F.struct("symbol", "daily_return")
    best = F.min_by(pick, F.struct((-F.col("daily_return")).alias("r"), F.col("symbol").alias("s")))
    worst = F.min_by(pick, F.struct(F.col("daily_return").alias("r"), F.col("symbol").alias("s")))
    return (rows.groupBy("date").agg(best.alias("_b"), worst.alias("_w"))
            .select("date", F.col("_b.symbol").alias("best_symbol"),
                    F.col("_b.daily_return").alias("best_return"),
                    F.col("_w.symbol").alias("worst_symbol"),
                    F.col("_w.daily_return").alias("worst_return")))


def daily_movers(daily: DataFrame) -> DataFrame:
    """Each date's symbols by return (highest first), marked up (>= 0) or down."""
    w = Window.partitionBy("date").orderBy(F.col("daily_return").desc(), F.col("symbol"), F.col("id"))
    return (daily.filter(F.col("daily_return").isNotNull())
            .select("date", F.row_number().over(w).cast("int").alias("position"), "symbol", "daily_return",
                    F.when(F.col("daily_return") >= 0, "up").otherwise("down").alias("direction")))


def missing_trading_days(daily: DataFrame) -> DataFrame:
    """Weekdays between each symbol's first and last stored date with no row."""
    spans = daily.groupBy("symbol").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    spine = (spans.select("symbol", F.explode(F.sequence("_lo", "_hi")).alias("date"))
             .filter(is_weekday("date")))
    return spine.join(daily.select("symbol", "date"), ["symbol", "date"], "left_anti")


def return_buckets(daily: DataFrame, low=-10, high=10, buckets: int = 20) -> DataFrame:
    """Equal-width return bucket with underflow 0 and overflow ``buckets + 1``."""
    return daily.select("id", "daily_return",
                        width_bucket_exact(F.col("daily_return"), low, high, buckets).alias("bucket"))


def close_open_ratio(daily: DataFrame) -> DataFrame:
    """close / open as a double; NULL where open is 0 or either is NULL."""
    return daily.select("id", F.try_divide(F.col("close").cast("double"), F.col("open").cast("double"))
                        .alias("ratio"))


def with_daily_key(daily: DataFrame) -> DataFrame:
    """id, symbol, date and a hashed surrogate key of (symbol, date)."""
    return daily.select("id", "symbol", "date", surrogate_key("symbol", "date").alias("sk"))


def sector_performance(daily: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Price change of each sector's symbols by calendar month, quarter and year.

    A symbol's change runs from its first open to its last close in the period, over rows with
    a positive open and close. Every period of the table has a row for every sector.
    """
    kinds = ("month", "quarter", "year")
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    price_change = (F.col("_close") - F.col("_open")).cast("double") / F.col("_open") * 100
    periods = F.explode(F.array(*[F.struct(F.lit(k).alias("period_type"), F.trunc("date", k).alias("period_start"))
                                  for k in kinds]))
    changes = (daily.filter("open > 0 AND close > 0").select("symbol", "date", "id", "open", "close", periods.alias("_p"))
               .groupBy("symbol", "_p.period_type", "_p.period_start")
               .agg(F.min_by("open", F.struct("date", "id")).alias("_open"),
                    F.max_by("close", F.struct("date", "id")).alias("_close"))
               .withColumn("_change", price_change))
    sectors = watchlist.groupBy("symbol").agg(F.min_by(F.struct("sector"), "id").alias("_w"))
    found = (changes.join(sectors, "symbol", "left")
             .groupBy(F.col("_w.sector").alias("sector"), "period_type", "period_start")
             .agg(F.count(F.lit(1)).alias("symbols"), F.count_if(F.col("_change") > 0).alias("rising"),
                  F.avg("_change").alias("avg_change"),
                  F.min_by("symbol", F.struct(-F.col("_change"), "symbol")).alias("best_symbol"),
                  F.min_by("symbol", F.struct("_change", "symbol")).alias("worst_symbol")))

    def starts(kind: str, months: int) -> Column:
        days = F.sequence(F.trunc(F.lit(first), kind), F.trunc(F.lit(last), kind), F.expr(f"INTERVAL {months} MONTH"))
        return F.transform(days, lambda day: F.struct(F.lit(kind).alias("period_type"), day.alias("period_start")))

    calendar = F.explode(F.flatten(F.array(*[starts(*kind) for kind in zip(kinds, (1, 3, 12))])))
    grid = (watchlist.select("sector").union(found.select("sector")).distinct()
            .select("sector", calendar.alias("_p")).select("sector", "_p.*"))
    values = ["symbols", "rising", "avg_change", "best_symbol", "worst_symbol"]
    empty = grid.withColumn("symbols", F.lit(0)).withColumn("rising", F.lit(0))
    return (found.unionByName(empty, allowMissingColumns=True).groupBy("sector", "period_type", "period_start")
            .agg(*[F.max(c).alias(c) for c in values]))
