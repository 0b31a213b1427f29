"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["watchlist", "price_ticks", "quote_messages", "quote_bars", "daily_summary",
          "news_feeds", "labelled_headlines", "headline_scores", "learned_scores",
          "price_forecasts", "direction_calls", "analyst_reports", "gold_history", "pages"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, con, sql: str, ignore: tuple[str, ...] = (), tol: float = 1e-9):
    """Assert equal multisets of rows (columns by name), floats within ``tol``."""
    columns = [c for c in spark_df.columns if c not in ignore]
    expected_df = con.sql(sql).df()
    assert sorted(c for c in expected_df.columns if c not in ignore) == sorted(columns), \
        (sorted(expected_df.columns), sorted(columns))
    got = sorted(rows_of(spark_df.select(*columns).collect(), columns), key=_key)
    exp = sorted(rows_of(expected_df[columns].to_dict("records"), columns), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y, tol) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
