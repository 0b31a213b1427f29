"""Watchlist maintenance: seeding, add requests and soft deletes.

Each operation returns the whole next version of the watchlist; the caller
writes it as a new table version. Applying the same requests again yields the
same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WATCHLIST_COLUMNS = ["id", "symbol", "company", "sector", "is_active", "added_at"]


def _new_ids(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Give ``rows`` ids above the current maximum, unique without a single-task window."""
    max_id = current.agg(F.max("id")).first()[0] or 0
    return rows.withColumn("id", F.lit(max_id + 1) + F.monotonically_increasing_id())


def seed_watchlist(current: DataFrame, seed: DataFrame, added_at: Column) -> DataFrame:
    """Add seed (symbol, company, sector) rows whose symbol is absent; keep the rest."""
    missing = (seed.dropDuplicates(["symbol"])
               .join(current.select("symbol"), "symbol", "left_anti")
               .withColumn("is_active", F.lit(True))
               .withColumn("added_at", added_at.cast("timestamp")))
    return current.select(*WATCHLIST_COLUMNS).unionByName(_new_ids(current, missing).select(*WATCHLIST_COLUMNS))


def normalise_requests(requests: DataFrame) -> DataFrame:
    """Upper-case request symbols (no trimming); a repeated symbol counts once."""
    upper = requests.withColumn("symbol", F.upper("symbol"))
    others = [c for c in requests.columns if c != "symbol"]
    if not others:
        return upper.distinct()
    return upper.groupBy("symbol").agg(*[F.first(c, ignorenulls=True).alias(c) for c in others])


def add_symbols(current: DataFrame, requests: DataFrame, added_at: Column) -> DataFrame:
    """Reactivate requested symbols that exist (keeping company and sector) and insert the rest."""
    req = normalise_requests(requests).select("symbol", F.lit(True).alias("_req"),
                                              F.col("company").alias("_company"), F.col("sector").alias("_sector"))
    cur = current.select(*WATCHLIST_COLUMNS)
    existing = (cur.join(req.select("symbol", "_req"), "symbol", "left")
                .withColumn("is_active", F.when(F.col("_req"), F.lit(True)).otherwise(F.col("is_active")))
                .select(*WATCHLIST_COLUMNS))
    fresh = (req.join(cur.select("symbol"), "symbol", "left_anti")
             .select("symbol", F.col("_company").alias("company"), F.col("_sector").alias("sector"),
                     F.lit(True).alias("is_active"), added_at.cast("timestamp").alias("added_at")))
    return existing.unionByName(_new_ids(current, fresh).select(*WATCHLIST_COLUMNS))


def deactivate_symbols(current: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Soft-delete requested symbols; return (next watchlist, unknown requested symbols)."""
    req = normalise_requests(requests.select("symbol")).select("symbol", F.lit(True).alias("_req"))
    cur = current.select(*WATCHLIST_COLUMNS)
    updated = (cur.join(req, "symbol", "left")
               .withColumn("is_active", F.when(F.col("_req"), F.lit(False)).otherwise(F.col("is_active")))
               .select(*WATCHLIST_COLUMNS))
    unknown = req.join(cur.select("symbol"), "symbol", "left_anti").select("symbol")
    return updated, unknown
