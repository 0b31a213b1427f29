"""Serving lookups and forecast grading on hand-built logs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators import evaluation as E
from tidemark.operators import serving as S
from tidemark.sources.schemas import PRICE_FORECASTS

T0 = dt.datetime(2026, 11, 10, 12, 0)


def forecasts(spark, rows):
    """rows: (id, symbol, current, predicted, direction, predicted_at)."""
    data = [(i, s, Decimal(c), Decimal(p), None, d, None, None, None, None, "LSTM", t, None)
            for i, s, c, p, d, t in rows]
    return spark.createDataFrame(data, PRICE_FORECASTS)


def tick_rows(spark, rows):
    return spark.createDataFrame([(s, t, Decimal(p)) for s, t, p in rows],
                                 "symbol string, event_time timestamp, price decimal(12,4)")


def test_match_is_strict_on_both_bounds(spark):
    fc = forecasts(spark, [(1, "A", "100", "102", "UP", T0)])
    ticks = tick_rows(spark, [("A", T0, "1"), ("A", T0 + dt.timedelta(days=2), "2")])
    assert E.match_actuals(fc, ticks).isEmpty()
    ticks = ticks.unionByName(tick_rows(spark, [("A", T0 + dt.timedelta(microseconds=1), "100"),
                                                ("A", T0 + dt.timedelta(hours=3), "7")]))
    graded = E.grade(E.match_actuals(fc, ticks), F.lit(T0)).first()
    assert (graded["actual_price"], graded["actual_direction"], graded["price_error"], graded["direction_correct"]) == \
        (Decimal("100.0000"), "DOWN", Decimal("2.0000"), False)
    assert graded["pct_error"] == Decimal("2.0000")


def test_match_takes_first_tick_in_later_minutes(spark):
    fc = forecasts(spark, [(1, "A", "10", "11", "UP", T0), (2, "A", "10", "9", "DOWN", T0 + dt.timedelta(hours=5)),
                           (3, "B", "10", "9", None, T0)])
    ticks = tick_rows(spark, [("A", T0 + dt.timedelta(minutes=30), "12"), ("A", T0 + dt.timedelta(hours=1), "13"),
                              ("A", T0 + dt.timedelta(hours=5, seconds=30), "8"),
                              ("B", T0 + dt.timedelta(days=1), "9")])
    got = {r["id"]: (r["actual_price"], r["direction_correct"])
           for r in E.grade(E.match_actuals(fc, ticks), F.lit(T0)).collect()}
    assert got == {1: (Decimal("12.0000"), True), 2: (Decimal("8.0000"), True), 3: (Decimal("9.0000"), False)}


def test_write_back_and_rerun(spark):
    fc = forecasts(spark, [(1, "A", "10", "11", "UP", T0), (2, "A", "10", "11", "UP", T0)])
    ticks = tick_rows(spark, [("A", T0 + dt.timedelta(minutes=1), "12")])
    as_of = F.lit(T0 + dt.timedelta(days=3)).cast("timestamp")
    graded = E.grade(E.match_actuals(E.pending_forecasts(fc, as_of), ticks), as_of)
    log = E.write_back(fc, graded)
    assert log.filter(F.col("evaluated_at").isNull()).isEmpty()
    assert E.pending_forecasts(log, as_of).isEmpty()


def test_dashboard_keeps_symbols_without_model_output(spark):
    snap = spark.createDataFrame([("A", Decimal("1"), Decimal("1"), Decimal("1"), "BEARISH", None)],
                                 "symbol string, price decimal(12,4), ma5 decimal(12,4), ma20 decimal(12,4), "
                                 "ma5_signal string, pct_change decimal(12,4)")
    empty_scores = spark.createDataFrame([], "id long, symbol string, sentiment string, confidence decimal(6,4), "
                                             "analyzed_at timestamp")
    empty_fc = forecasts(spark, []).limit(0)
    empty_dir = spark.createDataFrame([], "id long, symbol string, predicted_dir string, predicted_at timestamp")
    empty_rep = spark.createDataFrame([], "id long, symbol string, report string, generated_at timestamp")
    row = S.dashboard(snap, empty_scores, empty_fc, empty_dir, empty_rep).collect()
    assert len(row) == 1 and row[0]["sentiment"] is None and row[0]["llm_report"] is None


def test_newest_prefers_null_times_then_higher_id(spark):
    rep = spark.createDataFrame([(1, "A", "old", None, T0), (2, "A", "null-time", None, None),
                                 (3, "A", "null-time-higher", None, None), (4, "B", "b", None, T0)],
                                "id long, symbol string, report string, model string, generated_at timestamp")
    got = {r["symbol"]: r["report"] for r in S.latest_report(rep).collect()}
    assert got == {"A": "null-time-higher", "B": "b"}
    assert S.latest_report(rep, ["b"]).count() == 1


def test_accuracy_summary_without_evaluations(spark):
    fc = forecasts(spark, [(1, "A", "10", "11", "UP", T0)])
    syms = spark.createDataFrame([("A",), ("Z",)], "symbol string")
    got = {r["symbol"]: (r["total"], r["correct"], r["avg_error"]) for r in S.accuracy_summary(fc, syms).collect()}
    assert got == {"A": (0, None, None), "Z": (0, None, None)}
