"""Learned models: per-symbol price forecasts, the direction classifier and the
headline sentiment classifier.

* Price forecasts train one small model per symbol inside ``applyInPandas``
  on the symbol's scaled history (bounded by the 4,000-row history cap) and
  return the weights and test error as rows; the forecast itself is an array
  expression in the JVM. The model is a ridge-regularised linear autoregression over the
  last 20 scaled prices, fitted in closed form (deterministic, so runs are
  reproducible).
* The direction classifier is one MLlib logistic regression over all symbols,
  with class weights to balance up and down labels.
* The sentiment classifier is an MLlib pipeline: Unicode-space tokens, a
  learned vocabulary and a multinomial logistic regression.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import features as X
from tidemark.session import ship_package
from tidemark.sources.tables import hadoop_fs, materialize

MODEL_SCHEMA = "symbol string, coef array<double>, intercept double, train_samples int, test_mae double"


def _fit_ridge(windows: np.ndarray, targets: np.ndarray, alpha: float) -> np.ndarray:
    design = np.hstack([windows, np.ones((len(windows), 1))])
    penalty = alpha * np.eye(design.shape[1])
    penalty[-1, -1] = 0.0
    return np.linalg.solve(design.T @ design + penalty, design.T @ targets)


def fit_symbol(pdf: pd.DataFrame, window: int = X.WINDOW, train_fraction: float = 0.8,
               alpha: float = 1e-3) -> pd.DataFrame:
    """Fit one symbol's model on its scaled series and measure it on the test split.

    Samples are every ``window``-long run of scaled prices with the next value
    as target (as ``price_sequences`` cuts them); the first
    floor(train_fraction x m) samples train (as ``chronological_split``), the
    rest give the mean absolute test error in scaled units.
    """
    values = pdf.sort_values("seq")["scaled"].to_numpy(dtype=float)
    m = len(values) - window
    idx = np.arange(window)[None, :] + np.arange(m)[:, None]
    windows, targets = values[idx], values[window:]
    cut = int(np.floor(train_fraction * m))
    coef = _fit_ridge(windows[:cut], targets[:cut], alpha)
    test = windows[cut:] @ coef[:-1] + coef[-1]
    mae = float(np.mean(np.abs(test - targets[cut:]))) if m > cut else float("nan")
    return pd.DataFrame([{"symbol": pdf["symbol"].iloc[0], "coef": coef[:-1].tolist(), "intercept": float(coef[-1]),
                          "train_samples": cut, "test_mae": mae}])


def fit_price_models(scaled: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """One model per symbol from its scaled history: weights as rows, with the test error.

    Each group is one symbol's capped history (at most 4,000 scaled values),
    so a task's memory does not grow with the table.
    """
    ship_package(scaled.sparkSession)

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_symbol(pdf, train_fraction=train_fraction)

    return scaled.select("symbol", "seq", "scaled").groupBy("symbol").applyInPandas(fit_one, MODEL_SCHEMA)


def predict_scaled(window: Column, coef: Column, intercept: Column) -> Column:
    """Model output for a window: intercept + sum(window_i * coef_i), in the JVM."""
    products = F.zip_with(window, coef, lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v) + intercept


def forecast_price(window: Column, model: Column, low: Column, high: Column) -> Column:
    """Price after a window of scaled prices, at most one price range (``low`` to ``high``) beyond it."""
    raw = predict_scaled(window, model["coef"], model["intercept"])
    return X.unscale(F.least(F.greatest(raw, F.lit(-1.0)), F.lit(2.0)), low, high)


def price_forecasts(history: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """One next-price forecast per symbol of a capped training history.

    Prices are scaled per symbol; one model per symbol is fitted (or taken from
    ``models``, the output of ``fit_price_models``). The forecast from the last
    20 scaled prices is an array expression; it stays within one price range of
    the history and is unscaled and rounded half up to 4 places. Returns
    symbol, current_price, predicted_price, predicted_change,
    predicted_direction, model_type and test_mae. ``model_type`` keeps the
    label the forecast log uses for this model slot.
    """
    scaled = X.minmax_scale(history)
    if models is None:
        models = fit_price_models(scaled)
    last = Window.partitionBy("symbol").orderBy("seq")
    latest = (scaled.join(history.select("symbol", "seq", "price"), ["symbol", "seq"])
              .withColumn("_window", F.collect_list("scaled").over(last.rowsBetween(-(X.WINDOW - 1), 0)))
              .withColumn("_n", F.max("seq").over(Window.partitionBy("symbol")))
              .filter(F.col("seq") == F.col("_n"))
              .select("symbol", F.col("price").alias("current_price"), "p_min", "p_max", "_window"))
    predicted = F.round(forecast_price(F.col("_window"), F.struct("coef", "intercept"), F.col("p_min").cast("double"),
                                       F.col("p_max").cast("double")), 4).cast("decimal(12,4)")
    return (latest.join(models, "symbol")
            .select("symbol", "current_price", predicted.alias("predicted_price"), "test_mae")
            .withColumn("predicted_change",
                        F.round((F.col("predicted_price") - F.col("current_price")) * 100 / F.col("current_price"), 4)
                        .try_cast("decimal(8,4)"))
            .withColumn("predicted_direction",
                        F.when(F.col("predicted_price") > F.col("current_price"), "UP").otherwise("DOWN"))
            .withColumn("model_type", F.lit("LSTM"))
            .select("symbol", "current_price", "predicted_price", "predicted_change", "predicted_direction",
                    "model_type", "test_mae"))


class DirectionModel:
    """Standardiser (mean, scale) plus a logistic regression over the six features."""

    def __init__(self, mean: list[float], scale: list[float], model: LogisticRegressionModel,
                 holdout_accuracy: float | None = None):
        self.mean, self.scale, self.model = mean, scale, model
        self.holdout_accuracy = holdout_accuracy

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(os.path.join(path, "classifier"))
        save_standardizer(path, self.mean, self.scale, holdout_accuracy=self.holdout_accuracy)

    @classmethod
    def load(cls, path: str) -> "DirectionModel":
        meta = load_standardizer(path)
        return cls(meta["mean"], meta["scale"], LogisticRegressionModel.load(os.path.join(path, "classifier")),
                   meta.get("holdout_accuracy"))

    def score(self, rows: DataFrame) -> DataFrame:
        """Up/down probabilities (4 places), call and confidence for rows with ``features``."""
        z = X.apply_standardizer(rows, self.mean, self.scale).withColumn("zv", array_to_vector("z"))
        out = self.model.setFeaturesCol("zv").transform(z)
        prob = vector_to_array("probability")
        up = F.round(prob[1], 4).cast("decimal(6,4)")
        down = F.round(prob[0], 4).cast("decimal(6,4)")
        return (out.withColumn("prob_up", up).withColumn("prob_down", down)
                .withColumn("predicted_dir", F.when(F.col("prob_up") > F.col("prob_down"), "UP").otherwise("DOWN"))
                .withColumn("confidence", F.greatest("prob_up", "prob_down"))
                .drop("zv", "z", "rawPrediction", "probability", "prediction"))


def save_standardizer(folder: str, mean: list[float], scale: list[float], **extra) -> None:
    """Keep the feature mean and scale used for scoring (``standardizer.json``)."""
    _write_text(folder, "standardizer.json", json.dumps({"mean": mean, "scale": scale, **extra}))


def load_standardizer(folder: str) -> dict:
    return json.loads(_read_text(folder, "standardizer.json"))


def _write_text(folder: str, name: str, text: str) -> None:
    """Write a small text file next to a saved model (any Hadoop file system)."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    fs, path = hadoop_fs(spark, os.path.join(folder, name))
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(folder: str, name: str) -> str:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    fs, path = hadoop_fs(spark, os.path.join(folder, name))
    stream = fs.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class NotEnoughSamples(RuntimeError):
    """The direction classifier needs at least ``min_samples`` training samples."""


def train_direction_model(samples: DataFrame, seed: int = 42, min_samples: int = 100,
                          max_iter: int = 100) -> DirectionModel:
    """Fit the standardiser on all samples, split 80/20 by hash, weight classes on the
    training split and fit a logistic regression; records holdout accuracy."""
    samples = materialize(samples, "direction_samples")
    total = samples.count()
    if total < min_samples:
        raise NotEnoughSamples(f"{total} samples, need {min_samples}")
    mean, scale = X.fit_standardizer(samples)
    split = X.holdout_split(X.apply_standardizer(samples, mean, scale), seed)
    train = split.filter(F.col("split") == "train")
    weights = X.class_weights(train).select("label", F.col("weight").alias("w"))
    # Two rows (one per label), so the broadcast is bounded; the training rows are written once so
    # every optimizer pass reads files instead of re-planning the feature lineage.
    train = materialize(train.join(F.broadcast(weights), "label")
                        .select(F.col("z"), F.col("label").cast("double").alias("label"), "w"), "direction_train") \
        .select(array_to_vector("z").alias("zv"), "label", "w")
    lr = LogisticRegression(featuresCol="zv", labelCol="label", weightCol="w", maxIter=max_iter, regParam=1e-4,
                            standardization=False)
    model = lr.fit(train)
    test = split.filter(F.col("split") == "test").select(array_to_vector("z").alias("zv"), "label")
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return DirectionModel(mean, scale, model, float(acc) if acc is not None else None)


LABELS = ["NEGATIVE", "NEUTRAL", "POSITIVE"]


def sentiment_pipeline(max_iter: int = 50) -> Pipeline:
    """Tokens on Unicode white space (lower-cased, punctuation kept), counted in hashed slots so
    that every token takes part however many there are, and a multinomial logistic regression."""
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)\s+", gaps=True,
                               toLowercase=True, minTokenLength=1)
    slots = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18)
    lr = LogisticRegression(featuresCol="tf", labelCol="label_d", family="multinomial", maxIter=max_iter,
                            regParam=1e-3)
    return Pipeline(stages=[tokenizer, slots, lr])


def train_sentiment_model(labelled: DataFrame, max_iter: int = 50) -> PipelineModel:
    """Fit the sentiment pipeline on (text, label) rows; NULL text counts as ''."""
    rows = materialize(labelled.select(F.coalesce(F.col("text"), F.lit("")).alias("text"),
                                       F.col("label").cast("double").alias("label_d")), "sentiment_train")
    return sentiment_pipeline(max_iter).fit(rows)


def sentiment_probabilities(model: PipelineModel, df: DataFrame, text: Column) -> DataFrame:
    """Adds predicted (0-2, ties to the lower class) and the three class probabilities."""
    out = model.transform(df.withColumn("text", F.coalesce(text, F.lit(""))))
    prob = vector_to_array("probability")
    return (out.withColumn("prob_negative", prob[0]).withColumn("prob_neutral", prob[1])
            .withColumn("prob_positive", prob[2])
            .withColumn("predicted", F.col("prediction").cast("int"))
            .drop("tokens", "tf", "rawPrediction", "probability", "prediction"))


def rescore_headlines(model: PipelineModel, scores: DataFrame, learned: DataFrame, as_of: Column) -> DataFrame:
    """Learned scores for the last day's lexicon-scored headlines not rescored yet.

    Eligible: ``analyzed_at > as_of - 1 day`` and ``id`` not already a
    ``sentiment_id`` in ``learned`` (an anti-join, so reruns add nothing).
    Returns sentiment_id, symbol, headline, the label of the most probable
    class, its probability and the three class scores (4 places).
    """
    done = learned.select(F.col("sentiment_id").alias("id")).filter(F.col("id").isNotNull())
    eligible = (scores.filter(F.col("analyzed_at") > as_of - F.make_interval(days=F.lit(1)))
                .join(done, "id", "left_anti"))
    probs = sentiment_probabilities(model, eligible.select("id", "symbol", "headline"), F.col("headline"))
    labels = F.array(*[F.lit(x) for x in LABELS])

    def r(c):
        return F.round(F.col(c), 4).cast("decimal(6,4)")

    return probs.select(
        F.col("id").alias("sentiment_id"), "symbol", "headline",
        labels[F.col("predicted")].alias("nn_sentiment"),
        F.round(F.greatest("prob_negative", "prob_neutral", "prob_positive"), 4).cast("decimal(6,4)")
        .alias("nn_confidence"),
        r("prob_negative").alias("score_negative"), r("prob_neutral").alias("score_neutral"),
        r("prob_positive").alias("score_positive"))


def direction_calls(model: DirectionModel, silver: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Up/down call for each active symbol's newest silver tick having price_change and ma5."""
    active = watchlist.filter(F.col("is_active") == F.lit(True)).select("symbol")
    usable = (silver.join(active, "symbol", "left_semi")
              .filter(F.col("price_change").isNotNull() & F.col("ma5").isNotNull()))
    newest = (usable.groupBy("symbol")
              .agg(F.max_by(F.struct("price", "price_change", "pct_change", "ma5", "ma20", "volume"), "event_time")
                   .alias("_r"))
              .select("symbol", "_r.*"))
    return model.score(X.feature_vector(newest)).select(
        "symbol", F.col("price").alias("current_price"), "predicted_dir", "confidence", "prob_up", "prob_down")
