"""Reshaping jobs over the stored tables: unions, pivots, dedup and derived columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import safe_sum
from tidemark.functions.text import url_parameter
from tidemark.operators import reshape as R
from tidemark.plans.context import Run
from tidemark.sources.tables import hadoop_fs


def union_score_logs(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Both score logs stacked over the union of their columns, tagged with the source table."""
    t = Run(spark, tables_dir, **kw).tables
    return R.union_tables({"headline_scores": t.headline_scores, "learned_scores": t.learned_scores})


def stored_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The tables stored in ``tables_dir`` (the folder is the catalog), by name."""
    run = Run(spark, tables_dir)
    fs, folder = hadoop_fs(spark, tables_dir)
    names = sorted(entry.getPath().getName() for entry in fs.listStatus(folder))
    return {name: run.tables[name] for name, kind in map(os.path.splitext, names) if kind == ".parquet"}


def union_matching_tables(spark: SparkSession, tables_dir: str, pattern: str = "%_scores",
                          exclude: str | None = None, **kw) -> DataFrame:
    """Union of the stored tables whose names match ``pattern`` (case-insensitive LIKE)."""
    tables = stored_tables(spark, tables_dir)
    names = R.match_names(list(tables), pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {pattern!r}")
    return R.union_tables({n: tables[n] for n in names})


def dedup_bars(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """One quote bar per (symbol, interval, bar time): the copy with the largest volume."""
    bars = Run(spark, tables_dir, **kw).tables.quote_bars
    return R.deduplicate(bars, ["symbol", "bar_interval", "bar_time"], [F.col("volume").desc_nulls_last()])


def sentiment_pivot(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Per symbol, counts of each lexicon sentiment label."""
    scores = Run(spark, tables_dir, **kw).tables.headline_scores
    return R.pivot_values(scores, ["symbol"], "sentiment", ["POSITIVE", "NEUTRAL", "NEGATIVE"],
                          names=["positive_count", "neutral_count", "negative_count"]) \
        .select("symbol", *[F.col(c).cast("long").alias(c) for c in ("positive_count", "neutral_count", "negative_count")])


def direction_probs_unpivot(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Each direction call's probability columns as (field, text value) rows."""
    calls = Run(spark, tables_dir, **kw).tables.direction_calls
    return R.unpivot_columns(calls.select("id", "symbol", "confidence", "prob_up", "prob_down"), ["id", "symbol"],
                             field_name="field", value_name="value")


def sector_values(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Distinct watchlist sectors, most frequent first."""
    return R.column_values(Run(spark, tables_dir, **kw).tables.watchlist, "sector") \
        .select("sector", "rows", "position")


def blank_to_null_headlines(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Labelled headlines with empty strings turned into NULL."""
    return R.blank_to_null(Run(spark, tables_dir, **kw).tables.labelled_headlines)


def safe_score_total(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Sum of the three learned class scores, NULL counted as 0."""
    learned = Run(spark, tables_dir, **kw).tables.learned_scores
    total = safe_sum("score_negative", "score_neutral", "score_positive").cast("decimal(8,4)")
    return learned.select("id", total.alias("total"))


def page_url_parameters(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Paging and traffic-source parameters of every page's url."""
    pages = Run(spark, tables_dir, **kw).tables.pages
    return pages.select("page_id", *[url_parameter(F.col("url"), name).alias(name)
                                     for name in ("page", "ref", "utm_source")])
