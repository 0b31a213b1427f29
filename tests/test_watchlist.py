"""Watchlist maintenance semantics and idempotence."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import watchlist as W



def now():
    return F.lit(dt.datetime(2026, 12, 1)).cast("timestamp")


def current(spark):
    return spark.createDataFrame([(1, "ABC", "Old Co", "Energy", False, None), (2, "XYZ", "X Co", None, True, None)],
                                 "id long, symbol string, company string, sector string, is_active boolean, "
                                 "added_at timestamp")


def test_add_reactivates_and_keeps_company(spark):
    req = spark.createDataFrame([("abc", "New Co", "Tech"), ("new1", "N", "Tech"), ("NEW1", "N", "Tech")],
                                "symbol string, company string, sector string")
    out = W.add_symbols(current(spark), req, now())
    rows = {r["symbol"]: r for r in out.collect()}
    assert rows["ABC"]["is_active"] is True and rows["ABC"]["company"] == "Old Co" and rows["ABC"]["id"] == 1
    assert rows["NEW1"]["id"] > 2 and rows["NEW1"]["company"] == "N" and len(rows) == 3
    twice = W.add_symbols(out, req, now())
    cols = ["symbol", "company", "sector", "is_active"]
    assert twice.select(cols).exceptAll(out.select(cols)).isEmpty() and twice.count() == 3


def test_deactivate_reports_unknown(spark):
    req = spark.createDataFrame([("xyz",), ("nosuch1",)], "symbol string")
    out, unknown = W.deactivate_symbols(current(spark), req)
    assert {r["symbol"]: r["is_active"] for r in out.collect()} == {"ABC": False, "XYZ": False}
    assert [r["symbol"] for r in unknown.collect()] == ["NOSUCH1"]


def test_seed_leaves_existing_rows(spark):
    seed = spark.createDataFrame([("ABC", "Seed Co", "Tech"), ("NEW", "New", "Tech")],
                                 "symbol string, company string, sector string")
    out = W.seed_watchlist(current(spark), seed, now())
    rows = {r["symbol"]: r for r in out.collect()}
    assert rows["ABC"]["company"] == "Old Co" and rows["ABC"]["is_active"] is False
    assert rows["NEW"]["is_active"] is True and len(rows) == 3
    assert W.seed_watchlist(out, seed, now()).count() == 3
