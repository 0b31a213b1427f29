"""Backtest of the next-price models: each week is forecast by models that saw only earlier ticks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_date
from tidemark.operators.features import WINDOW, minmax_scale, training_history
from tidemark.operators.models import fit_price_models, forecast_price
from tidemark.operators.ticks import with_previous_prices


def whole_weeks(as_of: dt.datetime, count: int) -> list[dt.date]:
    """Mondays of the last ``count`` weeks that ended by ``as_of``, oldest first."""
    monday = as_of.date() - dt.timedelta(days=as_of.weekday())
    return [monday - dt.timedelta(weeks=k) for k in range(count, 0, -1)]


def models_before(silver_seq: DataFrame, watchlist: DataFrame, week: dt.date) -> DataFrame:
    """One model per active symbol with enough ticks before ``week``, from the newest of them.

    Beside the weights it holds the price range they are scaled with and the mean of all earlier prices.
    """
    earlier = silver_seq.filter(utc_date("event_time") < F.lit(week))
    scaled = minmax_scale(training_history(earlier, watchlist, keep="newest"))
    ranges = scaled.groupBy("symbol").agg(F.first("p_min").cast("double").alias("low"), F.first("p_max").cast("double").alias("high"))
    means = earlier.groupBy("symbol").agg(F.avg(F.col("price").cast("double")).alias("mean_price"))
    return (fit_price_models(scaled, train_fraction=1.0).select("symbol", F.struct("coef", "intercept").alias("model"))
            .join(ranges, "symbol").join(means, "symbol").withColumn("week", F.lit(week)))


def backtest(silver_seq: DataFrame, watchlist: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """Mean errors per active symbol and week: of the model, of repeating the last price and of the earlier mean.

    Every tick of a week is forecast from the 20 ticks before it. Weeks begin on Mondays, 00:00 UTC.
    Symbols without ticks in a week, or with too few before it, have no row for it.
    """
    models = None
    for week in weeks:
        fitted = models_before(silver_seq, watchlist, week)
        models = fitted if models is None else models.unionByName(fitted)
    day = utc_date("event_time")
    ticks = (with_previous_prices(silver_seq.select("symbol", "seq", "event_time", "price"), WINDOW)
             .withColumn("week", F.date_sub(day, F.weekday(day))).join(models, ["symbol", "week"]))
    span = F.col("high") - F.col("low")
    window = F.transform("previous", lambda price: F.when(span == 0, F.lit(0.0)).otherwise((price - F.col("low")) / span))
    price = F.col("price").cast("double")
    guesses = {"model_mae": forecast_price(window, F.col("model"), F.col("low"), F.col("high")),
               "last_price_mae": F.element_at("previous", -1), "mean_price_mae": F.col("mean_price")}
    return (ticks.groupBy("symbol", "week")
            .agg(F.count(F.lit(1)).alias("forecasts"), *[F.avg(F.abs(guess - price)).alias(name) for name, guess in guesses.items()])
            .withColumn("beats_last_price", F.col("model_mae") < F.col("last_price_mae")))
