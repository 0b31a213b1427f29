"""Table checks over the stored tables. Each returns its violating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import MICROS_PER_DAY, MICROS_PER_MINUTE
from tidemark.operators import checks as C
from tidemark.plans.context import Run


def check_return_range(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Daily rows whose return lies outside [-50, 50]."""
    daily = Run(spark, tables_dir, **kw).tables.daily_summary
    return C.check_range(daily, "daily_return", -50, 50).select("id", "symbol", "date", "daily_return")


def check_volume_present(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Symbols whose daily rows carry no volume at all."""
    return C.check_at_least_one(Run(spark, tables_dir, **kw).tables.daily_summary, "volume", ["symbol"])


def check_symbol_frequencies(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """(symbol, rows) pairs present in only one of the two score logs."""
    t = Run(spark, tables_dir, **kw).tables
    return C.check_same_frequencies(t.headline_scores, "symbol", t.learned_scores)


def check_score_rowcounts(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Per symbol, differing row counts between the two score logs."""
    t = Run(spark, tables_dir, **kw).tables
    return C.check_equal_rowcount(t.headline_scores, t.learned_scores, ["symbol"])


def check_symbol_sets_equal(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Symbols in the watchlist but not the daily summary, and the reverse."""
    t = Run(spark, tables_dir, **kw).tables
    return C.check_tables_equal(t.watchlist, t.daily_summary, ["symbol"])


def check_fewer_forecasts_than_ticks(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Symbols whose forecast log is not smaller than their raw tick table."""
    t = Run(spark, tables_dir, **kw).tables
    return C.check_fewer_rows(t.price_forecasts, t.price_ticks, ["symbol"])


def bar_end(interval, start):
    """End of a bar: start plus one minute ('1m') or one day ('1d')."""
    length = F.when(interval == "1m", F.lit(MICROS_PER_MINUTE)).when(interval == "1d", F.lit(MICROS_PER_DAY))
    return F.timestamp_micros(F.unix_micros(start) + length)


def check_bar_overlaps(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Bars whose span runs past the start of the next bar of the same symbol and interval."""
    bars = Run(spark, tables_dir, **kw).tables.quote_bars
    return C.check_disjoint_ranges(bars, "bar_time", bar_end(F.col("bar_interval"), F.col("bar_time")),
                                   ["symbol", "bar_interval"], keep=["symbol", "bar_interval", "bar_time"])


def check_forbidden_directions(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Forbidden forecast direction values."""
    forecasts = Run(spark, tables_dir, **kw).tables.price_forecasts
    return C.check_forbidden_values(forecasts, "predicted_direction", ["", "FLAT", "up", "down"])


def check_price_not_constant(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Symbols whose raw tick price never changes."""
    return C.check_not_constant(Run(spark, tables_dir, **kw).tables.price_ticks, "price", ["symbol"])


def check_blank_headlines(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Labelled headlines that are empty after trimming spaces."""
    labelled = Run(spark, tables_dir, **kw).tables.labelled_headlines
    return C.check_not_empty_string(labelled, "text").select("doc_id", "label")


def check_score_references(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Learned scores whose sentiment_id matches no lexicon score."""
    t = Run(spark, tables_dir, **kw).tables
    return C.check_references(t.learned_scores, "sentiment_id", t.headline_scores, "id").select("id", "sentiment_id")


def check_volume_null_share(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Symbols whose raw ticks have under 99% non-null volume."""
    ticks = Run(spark, tables_dir, **kw).tables.price_ticks
    return C.check_not_null_share(ticks, "volume", 0.99, 1.0, ["symbol"])


def check_tick_recency(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Symbols whose newest tick is more than a day older than the run time."""
    run = Run(spark, tables_dir, **kw)
    threshold = run.as_of_col - F.make_interval(days=F.lit(1))
    return C.check_recency(run.tables.price_ticks, "event_time", threshold, ["symbol"], name="last_event_time")


def check_offset_sequence(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Gaps and repeats in message offsets within each topic partition."""
    messages = Run(spark, tables_dir, **kw).tables.quote_messages
    return C.check_sequential(messages, "offset", ["topic", "partition"])


def check_bar_key_unique(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Repeated (symbol, interval, bar time) keys in the quote bars."""
    bars = Run(spark, tables_dir, **kw).tables.quote_bars
    return C.check_unique_combination(bars, ["symbol", "bar_interval", "bar_time"])
