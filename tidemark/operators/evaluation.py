"""Grading price forecasts against later ticks.

A pending forecast is matched with the first same-symbol tick strictly after
its prediction time and strictly within the horizon. Instead of a range join
(forecasts x ticks) the match is found in two bounded parts:

* ticks in the same minute as the prediction, joined on (symbol, minute);
* the first tick of the first later minute that has any tick, found by an
  as-of scan over a per-(symbol, minute) summary whose size depends on the
  calendar, not on how many ticks a symbol has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_date


def _minute(c: str | Column) -> Column:
    m = F.unix_micros(F.col(c) if isinstance(c, str) else c)
    return ((m - F.pmod(m, F.lit(MICROS_PER_MINUTE))) / MICROS_PER_MINUTE).cast("long")


def pending_forecasts(forecasts: DataFrame, as_of: Column, min_age_days: int = 1) -> DataFrame:
    """Unevaluated forecasts made more than ``min_age_days`` before the run."""
    return forecasts.filter(F.col("evaluated_at").isNull()
                            & (F.col("predicted_at") < as_of - F.make_interval(days=F.lit(min_age_days))))


def first_later_tick(points: DataFrame, ticks: DataFrame) -> DataFrame:
    """For each point (``id``, ``symbol``, ``after``) the first same-symbol tick later than ``after``.

    Returns ``id``, ``actual_time`` and ``actual_price``; points without a later tick are absent.
    """
    fc = points.select("id", "symbol", "after", _minute("after").alias("_m"))
    tk = ticks.select("symbol", "event_time", "price", _minute("event_time").alias("_m"))
    # Part 1: later ticks inside the point's own minute.
    f1 = fc.select("id", F.col("symbol").alias("_fs"), F.col("_m").alias("_fm"), F.col("after").alias("_fp"))
    same = (f1.join(tk, (F.col("_fs") == F.col("symbol")) & (F.col("_fm") == F.col("_m"))
                    & (F.col("event_time") > F.col("_fp")))
            .groupBy("id").agg(F.min_by(F.struct(F.col("event_time").alias("t"), F.col("price").alias("p")),
                                        F.col("event_time")).alias("_same")))
    # Part 2: first tick of the next minute holding any tick (as-of over minute summaries).
    firsts = tk.groupBy("symbol", "_m").agg(F.min_by(F.struct(F.col("event_time").alias("t"),
                                                              F.col("price").alias("p")), "event_time").alias("_first"))
    rows = (firsts.select("symbol", "_m", F.lit(1).alias("_kind"), "_first",
                          F.lit(None).cast(fc.schema["id"].dataType).alias("id"))
            .unionByName(fc.select("symbol", "_m", F.lit(0).alias("_kind"),
                                   F.lit(None).cast(firsts.schema["_first"].dataType).alias("_first"), "id")))
    later_first = Window.partitionBy("symbol").orderBy(F.col("_m").desc(), F.col("_kind").asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    nxt = (rows.withColumn("_next", F.last("_first", ignorenulls=True).over(later_first))
           .filter(F.col("_kind") == 0).select("id", "_next"))
    return (fc.select("id").join(same, "id", "left").join(nxt, "id", "left")
            .withColumn("_hit", F.coalesce(F.col("_same"), F.col("_next"))).filter(F.col("_hit").isNotNull())
            .select("id", F.col("_hit.t").alias("actual_time"), F.col("_hit.p").alias("actual_price")))


def newest_tick_until(points: DataFrame, ticks: DataFrame) -> DataFrame:
    """For each point (``id``, ``symbol``, ``until``) the newest same-symbol tick at or before ``until``.

    The mirror image of ``first_later_tick``: ticks of the point's own minute are joined, those of
    earlier minutes found in a summary with one row per symbol and minute.
    """
    asked = points.select("id", "symbol", "until", _minute("until").alias("_m"))
    tk = ticks.select("symbol", "event_time", "price", _minute("event_time").alias("_m"))
    newest = F.max_by(F.struct("event_time", "price"), "event_time").alias("_tick")
    within = asked.join(tk, ["symbol", "_m"]).filter("event_time <= until").groupBy("id").agg(newest)
    minutes = tk.groupBy("symbol", "_m").agg(newest)
    # A point comes before the ticks of its own minute.
    rows = asked.select("id", "symbol", "_m", F.lit(0).alias("_kind")).unionByName(
        minutes.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    earlier = Window.partitionBy("symbol").orderBy("_m", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.withColumn("_before", F.last("_tick", ignorenulls=True).over(earlier)).filter("_kind = 0").select("id", "_before"))
    return (before.join(within, "id", "left").withColumn("_tick", F.coalesce("_tick", "_before")).filter("_tick IS NOT NULL")
            .select("id", F.col("_tick.event_time").alias("tick_time"), "_tick.price"))


# What the logs' signals say about the price.
DIRECTIONS = {"UP": "UP", "DOWN": "DOWN", "POSITIVE": "UP", "NEGATIVE": "DOWN"}


def signal_scorecard(logs: dict[str, tuple[DataFrame, str, str]], ticks: DataFrame, as_of: Column) -> DataFrame:
    """How often each log's signals were right about the price a day later, per symbol.

    ``logs`` gives for each source its rows, the column with the signal and that with its time.
    The price at the signal is that of the newest tick until then; the later one is that of the
    newest tick within a day after it. Signals that lack one of them, are younger than a day or
    name no direction are not graded. Equal signals are counted before the prices are looked up.
    """
    day = F.make_interval(days=F.lit(1))
    calls = None
    for source, (rows, signal, time) in logs.items():
        direction = F.coalesce(*[F.when(F.col(signal) == word, F.lit(meaning)) for word, meaning in DIRECTIONS.items()])
        held = rows.select("symbol", F.lit(source).alias("source"), F.col(time).alias("at"), direction.alias("direction"))
        calls = held if calls is None else calls.unionByName(held)
    calls = (calls.filter(F.col("symbol").isNotNull() & F.col("direction").isNotNull() & (F.col("at") < as_of - day))
             .groupBy("symbol", "source", "at", "direction").agg(F.count(F.lit(1)).alias("n")))
    both = F.explode(F.array(*[F.struct(F.lit(later).alias("later"), until.alias("until"))
                               for later, until in ((False, F.col("at")), (True, F.col("at") + day))]))
    points = (calls.select("symbol", "at").distinct().select("symbol", "at", both.alias("_p"))
              .select(F.struct("symbol", "at", "_p.later").alias("id"), "symbol", "_p.until"))
    found = newest_tick_until(points, ticks).select("id.*", "tick_time", "price")
    prices = found.groupBy("symbol", "at").agg(
        F.max(F.when(~F.col("later"), F.col("price"))).alias("base"),
        F.max(F.when(F.col("later") & (F.col("tick_time") > F.col("at")), F.col("price"))).alias("actual")
    ).filter("base IS NOT NULL AND actual IS NOT NULL")
    rose = F.col("actual") > F.col("base")
    right = F.col("direction") == F.when(rose, "UP").otherwise("DOWN")
    return (calls.join(prices, ["symbol", "at"]).groupBy("symbol", "source")
            .agg(F.sum("n").alias("graded"), F.sum(F.when(right, F.col("n")).otherwise(0)).alias("correct"),
                 F.sum(F.when(rose, F.col("n")).otherwise(0)).alias("rises"))
            .withColumn("correct_pct", F.round(F.col("correct").cast("decimal(20,0)") * 100 / F.col("graded"), 1).cast("decimal(5,1)")))


def match_actuals(pending: DataFrame, ticks: DataFrame, horizon_days: int = 2) -> DataFrame:
    """Pending forecasts with ``actual_time`` and ``actual_price`` of the first tick in
    (predicted_at, predicted_at + horizon); forecasts without one are dropped.

    Only ticks of the pending symbols, between the first pending forecast and the end of the
    last one's horizon, are read.
    """
    first, last = pending.agg(F.min(F.unix_micros("predicted_at")), F.max(F.unix_micros("predicted_at"))).first()
    until = None if last is None else last + horizon_days * MICROS_PER_DAY
    ticks = (ticks.filter(F.col("event_time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(until))))
             .join(pending.select("symbol").distinct(), "symbol", "left_semi"))
    keep = ["id", "symbol", "current_price", "predicted_price", "predicted_direction", "predicted_at"]
    later = first_later_tick(pending.select("id", "symbol", F.col("predicted_at").alias("after")), ticks)
    return (pending.select(*keep).join(later, "id")
            .filter(F.col("actual_time") < F.col("predicted_at") + F.make_interval(days=F.lit(horizon_days))))


# Horizon buckets of the calibration report: name, first and last hour (exclusive) after the forecast.
HORIZONS = [("0-1h", 0, 1), ("1-6h", 1, 6), ("6-24h", 6, 24), ("24-48h", 24, 48)]


def forecast_calibration(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Mean absolute percent error of evaluated forecasts per symbol, model, week and horizon.

    The actual price is that of the first tick in the horizon. It is looked up once for each
    different symbol and forecast time, however many forecasts share them.
    """
    done = forecasts.filter(F.col("evaluated_at").isNotNull() & F.col("predicted_at").isNotNull())
    made = F.unix_micros("predicted_at")
    # A tick exactly at the forecast's time is no later tick; one exactly at a later bucket's start counts.
    buckets = F.explode(F.array(*[
        F.struct(F.lit(name).alias("horizon"),
                 F.timestamp_micros(made + first * MICROS_PER_HOUR - (1 if first else 0)).alias("after"),
                 F.timestamp_micros(made + last * MICROS_PER_HOUR).alias("until")) for name, first, last in HORIZONS]))
    points = (done.select("symbol", "predicted_at").distinct().select("symbol", "predicted_at", buckets.alias("_b"))
              .select(F.struct("symbol", "predicted_at", "_b.horizon", "_b.until").alias("id"), "symbol", "_b.after"))
    actual = (first_later_tick(points, ticks).filter(F.col("actual_time") < F.col("id.until"))
              .select("id.symbol", "id.predicted_at", "id.horizon", "actual_price"))
    day = utc_date("predicted_at")
    error = F.abs(F.col("predicted_price") - F.col("actual_price")).cast("double") / F.col("actual_price") * 100
    return (done.drop("actual_price").join(actual, ["symbol", "predicted_at"])
            .groupBy("symbol", "model_type", F.date_sub(day, F.weekday(day)).alias("week"), "horizon")
            .agg(F.count(F.lit(1)).alias("forecasts"), F.avg(error).alias("mean_abs_pct_error")))


def stage_runs(logs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Runs of the nightly stages, from each stage's result log and the log's time column.

    Rows of a log at most a minute apart belong to one run. Runs of all stages are then put in
    order of time; there are a few each night, so one task can order them.
    """
    times = None
    for stage, (rows, column) in logs.items():
        counted = (rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("t"))
                   .agg(F.count(F.lit(1)).alias("n")).select(F.lit(stage).alias("stage"), "t", "n"))
        times = counted if times is None else times.unionByName(counted)
    runs = (times.groupBy("stage", F.session_window("t", "1 minute"))
            .agg(F.min("t").alias("started_at"), F.max("t").alias("ended_at"), F.sum("n").alias("rows_written"))
            .drop("session_window"))
    order = Window.orderBy("started_at", "ended_at", "stage")
    return (runs.withColumn("next_stage", F.lead("stage").over(order))
            .withColumn("overlaps_next", F.coalesce(F.col("ended_at") > F.lead("started_at").over(order), F.lit(False))))


def grade(matched: DataFrame, evaluated_at: Column) -> DataFrame:
    """Actual direction, absolute and percent error, and whether the call was right."""
    actual = F.col("actual_price")
    error = F.abs(F.col("predicted_price") - actual)
    direction = F.when(actual > F.col("current_price"), "UP").otherwise("DOWN")
    return matched.select(
        "id", "symbol", actual.cast("decimal(12,4)").alias("actual_price"), direction.alias("actual_direction"),
        error.cast("decimal(12,4)").alias("price_error"),
        F.round(F.try_divide(error * 100, actual), 4).try_cast("decimal(8,4)").alias("pct_error"),
        F.coalesce(F.col("predicted_direction") == direction, F.lit(False)).alias("direction_correct"),
        evaluated_at.cast("timestamp").alias("evaluated_at"))


def write_back(forecasts: DataFrame, graded: DataFrame) -> DataFrame:
    """The forecast log with graded rows' actual fields set (matched by id)."""
    g = graded.select("id", *[F.col(c).alias(f"_g_{c}") for c in
                              ("actual_price", "actual_direction", "price_error", "direction_correct", "evaluated_at")])
    out = forecasts.join(g, "id", "left")
    hit = F.col("_g_evaluated_at").isNotNull()
    for c in ("actual_price", "actual_direction", "price_error", "direction_correct", "evaluated_at"):
        out = out.withColumn(c, F.when(hit, F.col(f"_g_{c}")).otherwise(F.col(c)))
    return out.select(*forecasts.columns)


def run_totals(graded: DataFrame) -> DataFrame:
    """One row: evaluated, correct and percent correct in this run."""
    return graded.agg(F.count(F.lit(1)).alias("evaluated"),
                      F.count_if(F.col("direction_correct")).alias("correct")) \
        .withColumn("pct_correct", F.round(F.try_divide(F.col("correct").cast("decimal(20,0)") * 100,
                                                        F.col("evaluated")), 1).cast("decimal(5,1)"))
