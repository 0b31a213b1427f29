"""Serving jobs: dashboard rows and latest-per-symbol lookups.

Every lookup answers for all symbols at once; passing ``symbols`` narrows it
to a few (upper-cased), like a single-symbol API call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import serving as S
from tidemark.operators import ticks as T
from tidemark.plans.context import Run


def _snapshot(run: Run) -> DataFrame:
    return T.symbol_snapshot(run.silver(), run.as_of_col)


def dashboard(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """One row per snapshot symbol with the newest sentiment, forecast, direction and report."""
    run = Run(spark, tables_dir, **kw)
    t = run.tables
    return S.dashboard(_snapshot(run), t.headline_scores, t.price_forecasts, t.direction_calls, t.analyst_reports)


def recent_prices(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None, **kw) -> DataFrame:
    """Ten newest raw ticks per symbol with the snapshot price and signal."""
    run = Run(spark, tables_dir, **kw)
    return S.recent_prices(run.tables.price_ticks, _snapshot(run), 10, symbols)


def recent_sentiment(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None, **kw) -> DataFrame:
    """Five newest lexicon and five newest learned scores per symbol."""
    t = Run(spark, tables_dir, **kw).tables
    return S.recent_sentiment(t.headline_scores, t.learned_scores, 5, symbols)


def recent_predictions(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None, **kw) -> DataFrame:
    """Five newest forecasts per symbol with the newest direction call and accuracy figures."""
    t = Run(spark, tables_dir, **kw).tables
    return S.recent_predictions(t.price_forecasts, t.direction_calls, 5, symbols)


def latest_report(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None, **kw) -> DataFrame:
    """Newest analyst report per symbol."""
    return S.latest_report(Run(spark, tables_dir, **kw).tables.analyst_reports, symbols)


def accuracy_summary(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None, **kw) -> DataFrame:
    """Accuracy figures for every watchlist symbol (or the requested ones)."""
    t = Run(spark, tables_dir, **kw).tables
    return S.accuracy_summary(t.price_forecasts, S.for_symbols(t.watchlist, symbols))


def forecast_accuracy(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Per-symbol accuracy of evaluated forecasts."""
    return S.forecast_accuracy(Run(spark, tables_dir, **kw).tables.price_forecasts)
