"""The nightly batch and its end-of-night status report."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import global_row_number
from tidemark.operators import daily as D
from tidemark.operators import serving as SV
from tidemark.operators import ticks as T
from tidemark.plans import daily, evaluation, models, refine, reports, sentiment
from tidemark.plans.context import Run

log = logging.getLogger(__name__)


def _newest(df: DataFrame, order: list, k: int, section: str, text_cut: dict | None = None) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    if text_cut:
        for col, n in text_cut.items():
            top = top.withColumn(col, F.left(F.col(col), F.lit(n)))
    return _top_rows(top, section, order)


def _rows(df: DataFrame, section: str, order: list) -> DataFrame:
    """A whole table as report rows, numbered in ``order`` without a single-task window."""
    numbered = global_row_number(df, order, "_position")
    return numbered.select(F.lit(section).alias("section"), F.col("_position").alias("position"),
                           F.to_json(F.struct(*df.columns)).alias("row_json"))


def _top_rows(df: DataFrame, section: str, order: list) -> DataFrame:
    """Report rows of an already limited (top-k) table."""
    w = Window.orderBy(*order)
    return df.select(F.lit(section).alias("section"), F.row_number().over(w).cast("int").alias("position"),
                     F.to_json(F.struct(*df.columns)).alias("row_json"))


def _count(df: DataFrame, section: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(section).alias("section"), F.lit(1).alias("position"), F.to_json(F.struct("rows")).alias("row_json"))


def status_report(bronze: DataFrame, silver: DataFrame, snapshot: DataFrame, summary: DataFrame, gold: DataFrame,
                  fact: DataFrame, dim: DataFrame, forecasts: DataFrame, scores: DataFrame, learned: DataFrame,
                  directions: DataFrame, analyses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Thirteen probes as (section, position, row_json): counts, whole small tables and newest rows.

    Every "newest k" probe is a distributed top-k (``orderBy().limit(k)``);
    the whole-table probes read per-symbol tables.
    """
    probes = [
        _count(bronze, "bronze_rows"),
        _count(silver, "silver_rows"),
        _rows(snapshot, "symbol_snapshot", [F.col("symbol")]),
        _rows(dim, "symbol_dimension", [F.col("symbol")]),
        _rows(SV.accuracy_summary(forecasts, watchlist.select("symbol")), "forecast_accuracy", [F.col("symbol")]),
        _newest(summary, [F.col("date").desc(), F.col("symbol")], 5, "daily_summary"),
        _newest(gold, [F.col("date").desc(), F.col("symbol")], 5, "gold_daily_metrics"),
        _newest(fact, [F.col("date").desc(), F.col("symbol")], 5, "stock_performance"),
        _newest(forecasts, [F.col("predicted_at").desc_nulls_last(), F.col("id").desc()], 5, "price_forecasts"),
        _newest(scores, [F.col("analyzed_at").desc_nulls_last(), F.col("id").desc()], 10, "sentiment_scores"),
        _newest(learned, [F.col("analyzed_at").desc_nulls_last(), F.col("id").desc()], 10, "learned_scores"),
        _newest(directions, [F.col("predicted_at").desc_nulls_last(), F.col("id").desc()], 10, "direction_calls"),
        _newest(analyses.select("id", "symbol", "report", "model", "generated_at"),
                [F.col("generated_at").desc_nulls_last(), F.col("id").desc()], 6, "analyst_reports", {"report": 150}),
    ]
    out = probes[0]
    for p in probes[1:]:
        out = out.unionByName(p)
    return out


def nightly_status_report(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """End-of-night probes over the stored tables and the layers derived from them."""
    run = Run(spark, tables_dir, **kw)
    t = run.tables
    silver = run.silver()
    fact = D.stock_performance(D.stage_daily(t.daily_summary))
    return status_report(t.price_ticks, silver, T.symbol_snapshot(silver, run.as_of_col), t.daily_summary,
                         T.gold_daily_metrics(silver, run.as_of_col), fact, D.symbol_stats(t.daily_summary),
                         t.price_forecasts, t.headline_scores, t.learned_scores, t.direction_calls,
                         t.analyst_reports, t.watchlist)


# The batch in order. Grading comes before the purge, which drops ticks that it needs.
STEPS = [
    ("bronze_to_silver", refine.bronze_to_silver),
    ("silver_to_gold", refine.silver_to_gold),
    ("forecast_evaluation", evaluation.forecast_evaluation),
    ("nightly_daily_load", daily.nightly_daily_load),
    ("stock_performance_marts", daily.stock_performance_marts),
    ("mart_quality_checks", daily.mart_quality_checks),
    ("headline_sentiment", sentiment.headline_sentiment),
    ("score_sentiment", models.score_sentiment),
    ("direction_model_job", models.direction_model_job),
    ("price_forecast_job", models.price_forecast_job),
    ("report_generation", reports.report_generation),
    ("retention_purge", refine.retention_purge),
]


def nightly_run(spark: SparkSession, tables_dir: str, halt_on_failed_checks: bool = True, generator=None,
                **kw) -> DataFrame:
    """Run the nightly batch with one run time; return position, step, rows and status of each step.

    Every step stores its tables in the run's output folder and reads them as earlier steps,
    or earlier nights in the same folder, left them. A failed mart test gives its step the
    status 'failed' and, unless ``halt_on_failed_checks`` is False, ends the run there.
    """
    run = Run(spark, tables_dir, **kw)
    done = []
    for position, (step, job) in enumerate(STEPS, 1):
        start = time.time()
        extra = {"generator": generator} if step == "report_generation" else {}
        result = job(spark, tables_dir, as_of=run.as_of, output_dir=run.output_dir, **extra)
        failed = []
        if step == "mart_quality_checks":
            tests = result.collect()
            rows, failed = len(tests), [t["test"] for t in tests if not t["passed"]]
        else:
            rows = result.count()
        done.append((position, step, rows, "failed" if failed else "ok"))
        log.info("%s: %s rows in %.1f s", step, rows, time.time() - start)
        if failed:
            log.warning("mart tests failed: %s", ", ".join(failed))
            if halt_on_failed_checks:
                break
    return spark.createDataFrame(done, "position int, step string, rows bigint, status string")


def nightly_run_to_end(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The nightly batch for tables with known bad days: failed mart tests are reported, not obeyed."""
    return nightly_run(spark, tables_dir, halt_on_failed_checks=False, **kw)
