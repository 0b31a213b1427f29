"""Forecast grading job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import evaluation as E
from tidemark.plans.context import Run
from tidemark.sources.tables import materialize, write_version

log = logging.getLogger(__name__)


def grade_pending(run: Run, forecasts: DataFrame, silver: DataFrame) -> DataFrame:
    pending = E.pending_forecasts(forecasts, run.as_of_col)
    return E.grade(E.match_actuals(pending, silver), run.as_of_col)


def forecast_evaluation(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Grade pending forecasts, write the forecast log back by id and log run totals.

    Graded rows get ``evaluated_at``, so a rerun over the written log grades
    nothing twice.
    """
    run = Run(spark, tables_dir, **kw)
    forecasts = run.tables.price_forecasts
    graded = materialize(grade_pending(run, forecasts, run.silver()), "graded")
    totals = E.run_totals(graded).first()
    log.info("forecast evaluation: %s evaluated, %s correct, %s%%", totals["evaluated"], totals["correct"],
             totals["pct_correct"])
    write_version(E.write_back(forecasts, graded), run.output_dir, "price_predictions")
    return graded


def evaluation_run_summary(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """One row for a grading run: forecasts evaluated, correct calls and percent correct."""
    run = Run(spark, tables_dir, **kw)
    graded = grade_pending(run, run.tables.price_forecasts, run.silver())
    return E.run_totals(graded)


def forecast_calibration(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """How far each forecast model is off, per symbol, week and horizon."""
    run = Run(spark, tables_dir, **kw)
    return E.forecast_calibration(run.tables.price_forecasts, run.silver())


def signal_scorecard(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Which signals deserve trust: forecasts, direction calls and both sentiment logs against the price a day later."""
    run = Run(spark, tables_dir, **kw)
    signals = {"price_forecasts": ("predicted_direction", "predicted_at"), "direction_calls": ("predicted_dir", "predicted_at"),
               "headline_scores": ("sentiment", "analyzed_at"), "learned_scores": ("nn_sentiment", "analyzed_at")}
    return E.signal_scorecard({name: (run.tables[name], *columns) for name, columns in signals.items()}, run.silver(), run.as_of_col)


def stage_run_history(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """When each nightly stage ran, what it wrote, and whether the next one began before it ended."""
    t = Run(spark, tables_dir, **kw).tables
    times = {"headline_scores": "analyzed_at", "learned_scores": "analyzed_at", "direction_calls": "predicted_at",
             "analyst_reports": "generated_at", "price_forecasts": "predicted_at"}
    return E.stage_runs({name: (t[name], column) for name, column in times.items()})
