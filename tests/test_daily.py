"""Daily summary operators on hand-computed cases."""

import datetime as dt

from pyspark.sql import functions as F

from builders import d, daily
from tidemark.operators import daily as D

D1, D2, D3 = dt.date(2026, 11, 2), dt.date(2026, 11, 3), dt.date(2026, 11, 4)


def test_day_categories(spark):
    rows = [(i, "A", dt.date(2026, 1, i), 10, 1, r) for i, r in
            enumerate([2.0001, 2, 0, -1.9999, -2, None], start=1)]
    got = [r["day_category"] for r in D.stage_daily(daily(spark, rows)).orderBy("id").collect()]
    assert got == ["strong_up", "up", "flat", "down", "strong_down", "strong_down"]


def test_running_and_rolling_returns(spark):
    fact = D.stock_performance(D.stage_daily(daily(spark, [(1, "A", D1, 10, 1, 1), (2, "A", D2, 10, 1, -2),
                                                           (3, "A", D3, 10, 1, 4)])))
    rows = fact.orderBy("date").collect()
    assert [r["cumulative_return"] for r in rows] == [d(1), d(-1), d(3)]
    assert rows[-1]["avg_return_5d"] == 1.0
    assert abs(rows[-1]["volatility_5d"] - 3.0) < 1e-12
    assert rows[0]["volatility_5d"] is None


def test_symbol_stats(spark):
    stats = D.symbol_stats(daily(spark, [(1, "A", D1, 10, 1, 1), (2, "A", D2, 10, 1, -2), (3, "A", D3, 10, 1, 4),
                                         (4, "B", D1, 10, 1, None)])).orderBy("symbol").collect()
    a, b = stats
    assert (a["positive_days"], a["negative_days"], a["avg_daily_return"], a["volatility"]) == (2, 1, d(1), d(3))
    assert b["avg_daily_return"] is None and b["volatility"] == d(0) and b["total_days"] == 1


def test_daily_rank_ties_and_nulls_first(spark):
    fact = D.stock_performance(D.stage_daily(daily(spark, [(1, "A", D1, 10, 1, 3), (2, "B", D1, 10, 1, 3),
                                                           (3, "C", D1, 10, 1, 1), (4, "D", D1, 10, 1, None)])))
    ranks = {r["symbol"]: r["daily_rank"] for r in fact.collect()}
    assert ranks == {"D": 1, "A": 2, "B": 2, "C": 4}


def test_upsert_updates_only_close_volume_return(spark):
    current = daily(spark, [(1, "A", D1, 11, 100, 1)]).withColumn("open", F.lit(d(10)))
    incoming = daily(spark, [(0, "A", D1, 21, 200, 5), (0, "B", D1, 30, 1, 0)]).withColumn("open", F.lit(d(20))) \
        .drop("id", "created_at")
    out = {r["symbol"]: r for r in D.upsert_daily(current, incoming, F.current_timestamp()).collect()}
    assert out["A"]["open"] == d(10) and out["A"]["close"] == d(21) and out["A"]["volume"] == 200
    assert out["A"]["id"] == 1 and out["B"]["id"] > 1 and out["B"]["created_at"] is not None
    again = D.upsert_daily(D.upsert_daily(current, incoming, F.current_timestamp()), incoming, F.current_timestamp())
    assert again.count() == 2


def test_rule_boundaries(spark):
    rows = daily(spark, [(1, "A", D1, 10, 1, 50), (2, "A", D2, 10, 1, 50.0001), (3, "A", D3, 10, -1, 1),
                         (4, "B", D1, 0, 0, -60, 1, 2)])
    got = sorted((r["id"], r["rule"]) for r in D.daily_rule_violations(rows, ["id"]).collect())
    assert got == [(2, "return_over_50"), (4, "close_not_positive"), (4, "high_below_low"),
                   (4, "return_over_50"), (4, "zero_volume")]


def test_movers_ties_go_to_first_symbol(spark):
    rows = daily(spark, [(1, "B", D1, 10, 1, 2), (2, "A", D1, 10, 1, 2), (3, "C", D1, 10, 1, -1),
                         (4, "D", D1, 10, 1, -1), (5, "E", D2, 10, 1, 0.5)])
    bw = {r["date"]: r for r in D.best_worst_movers(rows).collect()}
    assert (bw[D1]["best_symbol"], bw[D1]["worst_symbol"]) == ("A", "C")
    assert (bw[D2]["best_symbol"], bw[D2]["worst_symbol"]) == ("E", "E")
    order = [r["symbol"] for r in D.daily_movers(rows).filter(F.col("date") == D1).orderBy("position").collect()]
    assert order == ["A", "B", "C", "D"]


def test_missing_weekdays(spark):
    rows = daily(spark, [(1, "A", dt.date(2026, 11, 6), 10, 1, 1), (2, "A", dt.date(2026, 11, 11), 10, 1, 1)])
    got = sorted(r["date"] for r in D.missing_trading_days(rows).collect())
    assert got == [dt.date(2026, 11, 9), dt.date(2026, 11, 10)]


def test_return_buckets_edges(spark):
    rows = daily(spark, [(i, "A", D1, 10, 1, r) for i, r in
                         enumerate([-10, 0, 9.9999, 10, -10.0001, None, -9.9999], start=1)])
    got = [r["bucket"] for r in D.return_buckets(rows).orderBy("id").collect()]
    assert got == [1, 11, 20, 21, 0, None, 1]


def test_close_open_ratio(spark):
    rows = daily(spark, [(1, "A", D1, 10, 1, 1)]).withColumn("open", F.lit(d(4)))
    zero = daily(spark, [(2, "A", D1, 10, 1, 1)]).withColumn("open", F.lit(d(0)))
    got = {r["id"]: r["ratio"] for r in D.close_open_ratio(rows.unionByName(zero)).collect()}
    assert got == {1: 2.5, 2: None}


def test_surrogate_key_matches_md5(spark):
    import hashlib
    rows = daily(spark, [(1, "A", D1, 10, 1, 1)])
    row = D.with_daily_key(rows).first()
    assert row["sk"] == hashlib.md5(b"A-2026-11-02").hexdigest()
    nulls = rows.withColumn("symbol", F.lit(None).cast("string"))
    expected = hashlib.md5(b"_dbt_utils_surrogate_key_null_-2026-11-02").hexdigest()
    assert D.with_daily_key(nulls).first()["sk"] == expected


def test_freshness_check_boundaries(spark):
    from tidemark.plans.daily import mart_checks
    as_of = dt.date(2026, 12, 1)

    def recency(last_day):
        rows = [] if last_day is None else [(1, "A", last_day, 10, 1, 1)]
        fact = D.stock_performance(D.stage_daily(daily(spark, rows))) if rows else \
            D.stock_performance(D.stage_daily(daily(spark, [(1, "A", D1, 10, 1, 1)]).limit(0)))
        dim = D.symbol_stats(fact)
        checks = {r["test"]: r["failures"] for r in mart_checks(fact, dim, fact, as_of).collect()}
        return checks["fact_recency"]

    assert recency(as_of - dt.timedelta(days=7)) == 0
    assert recency(as_of - dt.timedelta(days=8)) == 1
    assert recency(None) == 0


def test_daily_bars_edge_values(spark):
    import math
    t = dt.datetime(2026, 11, 30, 5, 0)
    bars = spark.createDataFrame(
        [("A", "1d", t, 10.0, 11.0, 9.0, 10.5, 100), ("A", "1d", t - dt.timedelta(days=1), 1.0, 1.0, 1.0, 1.0, 1),
         ("B", "1d", t, 0.0, 1.0, 0.0, 1.0, 5), ("C", "1d", t, 10.0, 11.0, 9.0, math.nan, 7),
         ("D", "1d", t + dt.timedelta(days=1), 10.0, 10.0, 10.0, 10.0, 1), ("E", "1m", t, 1.0, 1.0, 1.0, 1.0, 1)],
        "symbol string, bar_interval string, bar_time timestamp, open double, high double, low double, "
        "close double, volume long")
    watch = spark.createDataFrame([(i, s, None, None, active, None) for i, (s, active) in
                                   enumerate([("A", True), ("B", True), ("C", True), ("D", True), ("E", True),
                                              ("F", None)])],
                                  "id long, symbol string, company string, sector string, is_active boolean, "
                                  "added_at timestamp")
    out = {r["symbol"]: r for r in D.daily_bars(bars, watch, dt.date(2026, 11, 30)).collect()}
    assert sorted(out) == ["A", "B", "C"]
    assert out["A"]["daily_return"] == d(5) and out["A"]["date"] == dt.date(2026, 11, 30)
    assert out["B"]["daily_return"] is None and out["B"]["open"] == d(0)
    assert out["C"]["close"] is None and out["C"]["daily_return"] is None


def test_mean_half_up_is_exact_for_large_groups(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal
    from tidemark.functions.numeric import mean_half_up
    rng = random.Random(9)
    rows = []
    for g in range(4):
        n = 20_000 + g
        vals = [Decimal(rng.randint(-50_000, 50_000)) / 10_000 for _ in range(n)]
        rows += [(g, v) for v in vals]
    df = spark.createDataFrame(rows, "g int, v decimal(8,4)")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(mean_half_up("v", 4).alias("m")).collect()}
    for g in range(4):
        vals = [v for k, v in rows if k == g]
        exact = (sum(vals) / len(vals)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        assert got[g] == exact
