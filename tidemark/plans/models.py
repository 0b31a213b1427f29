"""Feature, training and scoring jobs for the forecast, direction and sentiment models."""

from __future__ import annotations

import logging
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import backtest as B
from tidemark.operators import features as X
from tidemark.operators import models as MD
from tidemark.plans.context import Run
from tidemark.sources.tables import append_rows, hadoop_fs, materialize

log = logging.getLogger(__name__)


def silver_seq(run: Run) -> DataFrame:
    return run.silver(keep_seq=True)


def _history(run: Run) -> DataFrame:
    return X.training_history(silver_seq(run), run.tables.watchlist)


def training_history(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Oldest 4,000 silver ticks of each active symbol with at least 70 of them."""
    return _history(Run(spark, tables_dir, **kw))


def minmax_scale(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Training history scaled per symbol to [0, 1]."""
    return X.minmax_scale(_history(Run(spark, tables_dir, **kw)))


def price_sequences(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """20-value windows of the scaled history with the next value as target."""
    return X.price_sequences(X.minmax_scale(_history(Run(spark, tables_dir, **kw))))


def chronological_split(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Train/test split of each symbol's samples in time order."""
    seqs = X.price_sequences(X.minmax_scale(_history(Run(spark, tables_dir, **kw))))
    return X.chronological_split(seqs).select("symbol", "sample", "split")


def forecast_backtest(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Forecast errors of the last three whole weeks, each with models that know only earlier ticks."""
    run = Run(spark, tables_dir, **kw)
    return B.backtest(silver_seq(run), run.tables.watchlist, B.whole_weeks(run.as_of, 3))


def _direction_samples(run: Run) -> DataFrame:
    return X.direction_features(silver_seq(run), run.tables.watchlist)


def direction_features(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Six features and the next-tick label per silver tick (oldest 3,000 per active symbol)."""
    return _direction_samples(Run(spark, tables_dir, **kw))


def standardize_features(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Direction features z-scored with the whole set's mean and population deviation."""
    run = Run(spark, tables_dir, **kw)
    samples = materialize(_direction_samples(run), "samples")
    mean, scale = X.fit_standardizer(samples)
    MD.save_standardizer(os.path.join(run.output_dir, "direction_standardizer"), mean, scale)
    return X.apply_standardizer(samples, mean, scale).select("symbol", "event_time", "z", "label")


def holdout_split(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Seeded, partitioning-independent 80/20 split of the direction samples."""
    return X.holdout_split(_direction_samples(Run(spark, tables_dir, **kw))).select("symbol", "event_time", "split")


def class_weights(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Inverse-frequency weights of the up and down labels."""
    return X.class_weights(_direction_samples(Run(spark, tables_dir, **kw)))


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def price_forecast_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Train one model per active symbol on its scaled history, forecast the next price,
    log per-symbol test error (a ``forecast_test_errors`` log table plus a summary line) and
    append the forecasts to the forecast log."""
    run = Run(spark, tables_dir, **kw)
    history = materialize(_history(run), "history")
    models = materialize(MD.fit_price_models(X.minmax_scale(history)), "price_models")
    forecasts = materialize(MD.price_forecasts(history, models), "forecasts")
    append_rows(models.withColumn("trained_at", run.as_of_col), run.output_dir, "price_models")
    summary = forecasts.agg(F.count(F.lit(1)).alias("n"), F.avg("test_mae").alias("mean"),
                            F.max("test_mae").alias("worst"), F.max_by("symbol", "test_mae").alias("worst_symbol")).first()
    log.info("forecast test MAE over %s symbols: mean %s, worst %s (%s); per-symbol values are in test_mae",
             summary["n"], summary["mean"], summary["worst"], summary["worst_symbol"])
    append_rows(forecasts.select("symbol", "test_mae", run.as_of_col.alias("predicted_at")), run.output_dir,
                "forecast_test_errors")
    run.append("price_forecasts", forecasts.drop("test_mae"), "predicted_at")
    return forecasts


def direction_model(run: Run, retrain: bool = False, silver: DataFrame | None = None) -> MD.DirectionModel:
    """The saved direction model for these tables, trained first if absent or ``retrain``."""
    path = run.model_folder("direction")
    if not retrain and _exists(run.spark, os.path.join(path, "standardizer.json")):
        return MD.DirectionModel.load(path)
    source = silver if silver is not None else silver_seq(run)
    model = MD.train_direction_model(X.direction_features(source, run.tables.watchlist))
    log.info("direction model holdout accuracy: %s", model.holdout_accuracy)
    model.save(path)
    return model


def direction_model_job(spark: SparkSession, tables_dir: str, retrain: bool = False, **kw) -> DataFrame:
    """Score each active symbol's newest usable tick with the direction model and append
    the calls to the direction log."""
    run = Run(spark, tables_dir, **kw)
    silver = silver_seq(run)
    model = direction_model(run, retrain, silver)
    scored = materialize(MD.direction_calls(model, silver, run.tables.watchlist), "direction_calls")
    run.append("direction_calls", scored, "predicted_at")
    return scored


def sentiment_model(run: Run, retrain: bool = False) -> PipelineModel:
    """The saved sentiment classifier (with its vocabulary), trained first if absent or ``retrain``."""
    path = run.model_folder("sentiment")
    if not retrain and _exists(run.spark, os.path.join(path, "metadata")):
        return PipelineModel.load(path)
    model = MD.train_sentiment_model(run.tables.labelled_headlines)
    model.write().overwrite().save(path)
    return model


def train_sentiment_classifier(spark: SparkSession, tables_dir: str, retrain: bool = False, **kw) -> DataFrame:
    """Per labelled headline: predicted class and the three class probabilities."""
    run = Run(spark, tables_dir, **kw)
    model = sentiment_model(run, retrain)
    labelled = run.tables.labelled_headlines
    return MD.sentiment_probabilities(model, labelled, F.col("text")).select(
        "doc_id", "predicted", "prob_negative", "prob_neutral", "prob_positive")


def score_sentiment(spark: SparkSession, tables_dir: str, retrain: bool = False, **kw) -> DataFrame:
    """Rescore the last day's lexicon-scored headlines not yet rescored; append them."""
    run = Run(spark, tables_dir, **kw)
    out = materialize(MD.rescore_headlines(sentiment_model(run, retrain), run.tables.headline_scores,
                                           run.tables.learned_scores, run.as_of_col), "learned_scores")
    run.append("learned_scores", out, "analyzed_at")
    return out
