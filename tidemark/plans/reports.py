"""Analyst report jobs: context, prompts and generation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import reports as RP
from tidemark.operators import ticks as T
from tidemark.plans.context import Run
from tidemark.sources.tables import materialize


def context_of(run: Run, snapshot: DataFrame | None = None, daily: DataFrame | None = None,
               forecasts: DataFrame | None = None, directions: DataFrame | None = None,
               scores: DataFrame | None = None, learned: DataFrame | None = None) -> DataFrame:
    t = run.tables
    snap = snapshot if snapshot is not None else T.symbol_snapshot(run.silver(), run.as_of_col)
    return RP.report_context(t.watchlist, snap, daily if daily is not None else t.daily_summary,
                             scores if scores is not None else t.headline_scores,
                             learned if learned is not None else t.learned_scores,
                             forecasts if forecasts is not None else t.price_forecasts,
                             directions if directions is not None else t.direction_calls, run.as_of_col)


def report_context(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """One nested context record per active symbol."""
    return context_of(Run(spark, tables_dir, **kw))


def report_prompts(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The analyst prompt of every active symbol."""
    return RP.report_prompts(context_of(Run(spark, tables_dir, **kw)))


def write_reports(run: Run, prompts: DataFrame, generator: Callable[[str, dict], str] | None = None, **limits) -> DataFrame:
    """Generate reports and append them (with id and time) to the report log.

    Symbols with a report of this run time in the log are left out, so a run repeated after
    failed calls asks only for what is missing. ``limits`` are those of ``generate_reports``.
    """
    written = run.tables.analyst_reports.filter((F.col("generated_at") == run.as_of_col) & (F.trim("report") != ""))
    missing = prompts.join(written.select("symbol"), "symbol", "left_anti")
    reports = materialize(RP.generate_reports(missing, generator, **limits), "reports")
    logged = reports.select("symbol", F.when(F.col("error").isNull(), F.col("report")).otherwise(F.lit(""))
                            .alias("report"), "model", "data_snapshot", "error")
    run.append("analyst_reports", logged, "generated_at")
    return reports


def report_generation(spark: SparkSession, tables_dir: str, generator=None, **kw) -> DataFrame:
    """Nightly reports: context, prompt, text generation, appended with an input snapshot."""
    run = Run(spark, tables_dir, **kw)
    return write_reports(run, RP.report_prompts(context_of(run)), generator)
