"""Daily summary jobs: the nightly load, staging, marts and their checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import checks as C
from tidemark.operators import daily as D
from tidemark.plans.context import Run
from tidemark.sources.tables import append_rows, materialize, read_current, write_version

log = logging.getLogger(__name__)


class BatchRejected(RuntimeError):
    """The incoming daily batch broke a quality rule or was empty."""


def daily_bars(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Latest day bar per active symbol, shaped as a daily row for the run date."""
    run = Run(spark, tables_dir, **kw)
    return D.daily_bars(run.tables.quote_bars, run.tables.watchlist, run.run_date)


def load_daily(run: Run, current: DataFrame | None = None) -> tuple[DataFrame, DataFrame, bool]:
    """Fetch, validate and upsert the run date's bars.

    Returns (daily summary after the load, violations, loaded). An empty batch
    raises ``BatchRejected``; a batch with any violation leaves the table as it
    is.
    """
    current = current if current is not None else run.tables.daily_summary
    incoming = D.daily_bars(run.tables.quote_bars, run.tables.watchlist, run.run_date).cache()
    if incoming.isEmpty():
        incoming.unpersist()
        raise BatchRejected(f"no day bars for {run.run_date}")
    violations = D.daily_rule_violations(incoming, ["symbol", "date"]).cache()
    if not violations.isEmpty():
        log.warning("daily batch for %s rejected", run.run_date)
        return current, violations, False
    return D.upsert_daily(current, incoming, run.as_of_col), violations, True


def nightly_daily_load(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Nightly load into a new version of the daily summary; logs the day's movers.

    The rule violations of a rejected batch are added to the table ``daily_load_violations``.
    """
    run = Run(spark, tables_dir, **kw)
    loaded, violations, ok = load_daily(run)
    if not ok:
        append_rows(violations, run.output_dir, "daily_load_violations")
    write_version(loaded, run.output_dir, "daily_stock_summary")
    result = read_current(spark, run.output_dir, "daily_stock_summary")
    if ok:
        day = result.filter(F.col("date") == F.lit(run.run_date))
        for row in D.best_worst_movers(day).collect():
            log.info("movers %s: best %s %s, worst %s %s", row["date"], row["best_symbol"],
                     row["best_return"], row["worst_symbol"], row["worst_return"])
    return result


def backfill_daily_summary(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Load the day bars of missed nights, each on its own merits; return every bar handled.

    Sound rows are added to the daily summary, whose present rows stay as they are. The others
    make up the table ``daily_summary_quarantine`` until a later bar or load settles them.
    """
    run = Run(spark, tables_dir, **kw)
    t = run.tables
    found = materialize(D.missing_daily_rows(t.quote_bars, t.watchlist, t.daily_summary, run.run_date), "backfill")
    run.append("daily_summary", found.filter("loaded").drop("loaded", "broken_rules"), "created_at")
    write_version(found.filter("NOT loaded").drop("loaded"), run.output_dir, "daily_summary_quarantine")
    return found


def validate_daily_rows(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Every stored daily row checked against the pre-load rules."""
    run = Run(spark, tables_dir, **kw)
    return D.daily_rule_violations(run.tables.daily_summary, ["id", "symbol", "date"])


def stage_daily(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Daily rows with their day category."""
    return D.stage_daily(Run(spark, tables_dir, **kw).tables.daily_summary)


def symbol_stats(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Per-symbol performance dimension."""
    return D.symbol_stats(Run(spark, tables_dir, **kw).tables.daily_summary)


def mart_checks(fact: DataFrame, dim: DataFrame, source: DataFrame, as_of_date) -> DataFrame:
    """The nightly mart test battery: one row per test with its failure count.

    Fact and dimension tests are counted in one aggregation each (one scan per
    table); a NULL comparison never counts as a failure.
    """
    def failures(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    fact_tests = {
        "fact_symbol_not_null": F.col("symbol").isNull(),
        "fact_date_not_null": F.col("date").isNull(),
        "fact_close_not_null": F.col("close").isNull(),
        "fact_close_positive": F.col("close") <= 0,
        "fact_price_positive": F.col("close") <= 0,
        "fact_volume_positive": F.col("volume") <= 0,
        "fact_high_low": F.col("high") < F.col("low"),
        "fact_return_bound": F.abs(F.col("daily_return")) > 50,
    }
    dim_tests = {
        "dim_symbol_not_null": F.col("symbol").isNull(),
        "dim_volatility_not_null": F.col("volatility").isNull(),
        "dim_total_days_positive": F.col("total_days") <= 0,
    }
    unique_keys = C.check_unique(dim, "symbol").select(F.lit(1).alias("_dup"))
    # One scan per input, tagged by origin, so every count lands in a single aggregation row.
    tagged = (fact.select(F.lit("fact").alias("_src"), *[c.alias(n) for n, c in fact_tests.items()],
                          F.col("date").alias("_date"))
              .unionByName(dim.select(F.lit("dim").alias("_src"), *[c.alias(n) for n, c in dim_tests.items()]),
                           allowMissingColumns=True)
              .unionByName(unique_keys.select(F.lit("dup").alias("_src")), allowMissingColumns=True)
              .unionByName(source.select(F.lit("source").alias("_src")), allowMissingColumns=True))

    def is_src(name: str):
        return F.col("_src") == name

    wide = tagged.agg(
        *[failures(F.col(n)).alias(n) for n in list(fact_tests) + list(dim_tests)],
        F.count_if(is_src("dup")).alias("dim_symbol_unique"),
        F.when(F.count_if(is_src("fact")) != F.count_if(is_src("source")), 1).otherwise(0).cast("long")
        .alias("fact_rowcount"),
        F.when(F.datediff(F.lit(as_of_date), F.max("_date")) > 7, 1).otherwise(0).cast("long").alias("fact_recency"))
    names = list(fact_tests) + list(dim_tests) + ["dim_symbol_unique", "fact_rowcount", "fact_recency"]
    long = wide.select(*[F.col(n).cast("long").alias(n) for n in names]).unpivot([], names, "test", "failures")
    return long.withColumn("passed", F.col("failures") == 0)


def build_marts(run: Run, daily: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fact, dimension and their checks from a daily summary."""
    fact = D.stock_performance(D.stage_daily(daily))
    dim = D.symbol_stats(daily)
    return fact, dim, mart_checks(fact, dim, daily, run.as_of.date())


class MartCheckFailed(RuntimeError):
    """A mart test failed; later nightly steps must not run."""


def stock_performance_marts(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Rebuild the fact and dimension tables, run the mart tests on what was written, return the fact.

    A failed test raises ``MartCheckFailed`` only when ``strict=True``;
    otherwise failures are logged, so reports over dirty history still build.
    """
    strict = kw.pop("strict", False)
    run = Run(spark, tables_dir, **kw)
    daily = run.tables.daily_summary
    write_version(D.stock_performance(D.stage_daily(daily)), run.output_dir, "fct_stock_performance")
    write_version(D.symbol_stats(daily), run.output_dir, "dim_symbol_stats")
    fact = read_current(spark, run.output_dir, "fct_stock_performance")
    dim = read_current(spark, run.output_dir, "dim_symbol_stats")
    checks = mart_checks(fact, dim, daily, run.as_of.date())
    failed = [r["test"] for r in checks.filter(~F.col("passed")).collect()]
    if failed:
        log.warning("mart tests failed: %s", failed)
        if strict:
            raise MartCheckFailed(", ".join(failed))
    return fact


def mart_quality_checks(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The mart test battery over freshly built fact and dimension tables."""
    run = Run(spark, tables_dir, **kw)
    return build_marts(run, run.tables.daily_summary)[2]


def best_worst_movers(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return D.best_worst_movers(Run(spark, tables_dir, **kw).tables.daily_summary)


def daily_movers(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return D.daily_movers(Run(spark, tables_dir, **kw).tables.daily_summary)


def missing_trading_days(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return D.missing_trading_days(Run(spark, tables_dir, **kw).tables.daily_summary)


def return_buckets(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return D.return_buckets(Run(spark, tables_dir, **kw).tables.daily_summary)


def safe_close_open_ratio(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return D.close_open_ratio(Run(spark, tables_dir, **kw).tables.daily_summary)


def daily_surrogate_key(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return D.with_daily_key(Run(spark, tables_dir, **kw).tables.daily_summary)


def sector_period_performance(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Sector report: average change, breadth, best and worst symbol by month, quarter and year."""
    t = Run(spark, tables_dir, **kw).tables
    return D.sector_performance(t.daily_summary, t.watchlist)
