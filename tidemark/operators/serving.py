"""Serving lookups: latest-per-symbol views and the dashboard.

"Newest" means time descending with NULL times first, ties to the higher id.
Top-1 lookups use ``max_by`` (reduced map-side); top-k lookups use a
row-number filter that Spark turns into a partial per-task limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import mean_half_up
from tidemark.functions.ordering import newest_order, newest_per_key, top_k_per_key


def for_symbols(df: DataFrame, symbols: list[str] | None) -> DataFrame:
    """Restrict to requested symbols (upper-cased); None means every symbol."""
    if symbols is None:
        return df
    return df.filter(F.col("symbol").isin([s.upper() for s in symbols]))


def dashboard(snapshot: DataFrame, scores: DataFrame, forecasts: DataFrame, directions: DataFrame,
              reports: DataFrame) -> DataFrame:
    """One row per snapshot symbol with its newest sentiment, forecast, direction call and report."""
    sent = newest_per_key(scores, ["symbol"], "analyzed_at", ["sentiment", "confidence"]) \
        .withColumnRenamed("confidence", "sentiment_confidence")
    fc = newest_per_key(forecasts, ["symbol"], "predicted_at", ["predicted_direction", "predicted_change"]) \
        .withColumnRenamed("predicted_direction", "lstm_direction").withColumnRenamed("predicted_change", "lstm_change")
    dr = newest_per_key(directions, ["symbol"], "predicted_at", ["predicted_dir"]) \
        .withColumnRenamed("predicted_dir", "nn_direction")
    rp = newest_per_key(reports, ["symbol"], "generated_at", ["report"]).withColumnRenamed("report", "llm_report")
    base = snapshot.select("symbol", "price", "ma5", "ma20", "ma5_signal", "pct_change")
    return (base.join(sent, "symbol", "left").join(fc, "symbol", "left")
            .join(dr, "symbol", "left").join(rp, "symbol", "left")
            .select("symbol", "price", "ma5", "ma20", "ma5_signal", "pct_change", "sentiment",
                    "sentiment_confidence", "lstm_direction", "lstm_change", "nn_direction", "llm_report"))


def recent_prices(bronze: DataFrame, snapshot: DataFrame, k: int = 10, symbols: list[str] | None = None) -> DataFrame:
    """Each symbol's ``k`` newest raw ticks by ingest time, with its snapshot price and signal."""
    ticks = for_symbols(bronze, symbols)
    top = top_k_per_key(ticks, ["symbol"], newest_order("ingested_at"), k)
    snap = snapshot.select("symbol", F.col("price").alias("snap_price"), "ma5_signal")
    return (top.join(snap, "symbol", "left")
            .select("symbol", "position", "id", "price", "open", "high", "low", "volume", "event_time",
                    "ingested_at", "snap_price", "ma5_signal"))


def recent_sentiment(scores: DataFrame, learned: DataFrame, k: int = 5, symbols: list[str] | None = None) -> DataFrame:
    """Newest ``k`` lexicon and newest ``k`` learned scores per symbol, tagged by method."""
    lex = top_k_per_key(for_symbols(scores, symbols), ["symbol"], newest_order("analyzed_at"), k).select(
        "symbol", F.lit("lexicon").alias("method"), "position", "id", "headline", "sentiment", "confidence",
        "analyzed_at")
    nn = top_k_per_key(for_symbols(learned, symbols), ["symbol"], newest_order("analyzed_at"), k).select(
        "symbol", F.lit("learned").alias("method"), "position", "id", "headline",
        F.col("nn_sentiment").alias("sentiment"), F.col("nn_confidence").alias("confidence"), "analyzed_at")
    return lex.unionByName(nn)


def accuracy_figures(forecasts: DataFrame) -> DataFrame:
    """Per symbol over evaluated forecasts: total, correct (NULL when none) and mean error (2 dp)."""
    done = forecasts.filter(F.col("evaluated_at").isNotNull())
    correct = F.count_if(F.col("direction_correct") == F.lit(True))
    return (done.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.when(correct > 0, correct).alias("correct"),
                 mean_half_up("price_error", 2).alias("avg_error")))


def accuracy_summary(forecasts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Accuracy figures for each requested symbol; (0, NULL, NULL) when nothing is evaluated."""
    figs = accuracy_figures(forecasts)
    return (symbols.select("symbol").join(figs, "symbol", "left")
            .select("symbol", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.col("correct").cast("long").alias("correct"),
                    F.col("avg_error").cast("decimal(12,2)").alias("avg_error")))


def recent_predictions(forecasts: DataFrame, directions: DataFrame, k: int = 5,
                       symbols: list[str] | None = None) -> DataFrame:
    """Each symbol's ``k`` newest forecasts with its newest direction call and accuracy figures."""
    fc = for_symbols(forecasts, symbols)
    top = top_k_per_key(fc, ["symbol"], newest_order("predicted_at"), k)
    dr = newest_per_key(for_symbols(directions, symbols), ["symbol"], "predicted_at", ["predicted_dir", "confidence"])
    figs = accuracy_figures(fc)
    return (top.join(dr, "symbol", "left").join(figs, "symbol", "left")
            .select("symbol", "position", "id", "current_price", "predicted_price", "predicted_direction",
                    "actual_price", "direction_correct", "predicted_at",
                    F.col("predicted_dir").alias("nn_direction"), F.col("confidence").alias("nn_confidence"),
                    F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.col("correct").cast("long").alias("correct"),
                    F.col("avg_error").cast("decimal(12,2)").alias("avg_error")))


def latest_report(reports: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Newest analyst report per symbol."""
    return newest_per_key(for_symbols(reports, symbols), ["symbol"], "generated_at",
                          ["id", "report", "model", "generated_at"])


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Per symbol over evaluated forecasts: count, correct calls, mean error, accuracy percent."""
    done = forecasts.filter(F.col("evaluated_at").isNotNull())
    correct = F.count_if(F.col("direction_correct") == F.lit(True))
    agg = done.groupBy("symbol").agg(F.count(F.lit(1)).alias("total_predictions"), correct.alias("correct"),
                                     mean_half_up("price_error", 4).alias("avg_price_error"))
    pct = F.round(F.col("correct").cast("decimal(20,0)") * 100 / F.col("total_predictions").cast("decimal(20,0)"), 1)
    return agg.withColumn("direction_accuracy_pct", pct.cast("decimal(5,1)"))
