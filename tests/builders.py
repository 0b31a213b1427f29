"""Small hand-built tables for tests."""

import datetime as dt
from decimal import Decimal

from tidemark.sources.schemas import DAILY_SUMMARY, PRICE_TICKS

T0 = dt.datetime(2026, 11, 2, 14, 30)


def d(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def ticks(spark, rows):
    """rows: (id, symbol, price, volume, seconds after T0)."""
    data = []
    for i, sym, price, vol, sec in rows:
        t = T0 + dt.timedelta(seconds=sec)
        data.append((i, sym, d(price), d(price), d(price), d(price), vol, 0, t, t + dt.timedelta(seconds=2)))
    return spark.createDataFrame(data, PRICE_TICKS)


def daily(spark, rows):
    """rows: (id, symbol, date, close, volume, daily_return[, high, low])."""
    data = []
    for r in rows:
        i, sym, day, close, vol, ret = r[:6]
        high = r[6] if len(r) > 6 else close
        low = r[7] if len(r) > 7 else close
        data.append((i, sym, day, d(close), d(high), d(low), d(close), vol, d(ret), None))
    return spark.createDataFrame(data, DAILY_SUMMARY)
