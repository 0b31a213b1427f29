"""Watchlist jobs: the active list and request-driven maintenance."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import daily as D
from tidemark.operators import watchlist as W
from tidemark.plans.context import Run
from tidemark.sources.tables import read_current, write_version

log = logging.getLogger(__name__)


def active_symbols(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Active watchlist symbols with company and sector."""
    return D.active_symbols(Run(spark, tables_dir, **kw).tables.watchlist)


def apply_seed(run: Run, seed: DataFrame) -> DataFrame:
    """Write the seeded watchlist as a new version and return it."""
    write_version(W.seed_watchlist(run.tables.watchlist, seed, run.as_of_col), run.output_dir, "watchlist")
    return read_current(run.spark, run.output_dir, "watchlist")


def apply_add_requests(run: Run, requests: DataFrame) -> DataFrame:
    """Write the watchlist after add requests as a new version and return it."""
    write_version(W.add_symbols(run.tables.watchlist, requests, run.as_of_col), run.output_dir, "watchlist")
    return read_current(run.spark, run.output_dir, "watchlist")


def apply_remove_requests(run: Run, requests: DataFrame) -> tuple[DataFrame, list[str]]:
    """Write the watchlist after removal requests; return it and the unknown symbols."""
    updated, unknown = W.deactivate_symbols(run.tables.watchlist, requests)
    missing = sorted(r["symbol"] for r in unknown.collect())
    if missing:
        log.warning("unknown symbols in removal requests: %s", missing)
    write_version(updated, run.output_dir, "watchlist")
    return read_current(run.spark, run.output_dir, "watchlist"), missing
