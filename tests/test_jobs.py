"""Whole jobs: nightly load laws, nightly headlines, report generation failures, the nightly batch."""

import datetime as dt
import os
import tempfile
import xml.etree.ElementTree as ET
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import daily as D
from tidemark.operators import reports as RP
from tidemark.plans import daily as PD
from tidemark.plans import nightly, reports
from tidemark.plans.context import Run
from tidemark.sources.tables import read_table


def test_daily_load_is_idempotent(spark, sf001):
    run = Run(spark, sf001)
    once, _, ok = PD.load_daily(run)
    assert ok
    incoming = D.daily_bars(run.tables.quote_bars, run.tables.watchlist, run.run_date)
    twice = D.upsert_daily(once, incoming, run.as_of_col)
    cols = [c for c in once.columns if c not in ("id", "created_at")]
    assert once.select(cols).exceptAll(twice.select(cols)).isEmpty()
    assert twice.count() == once.count()


def test_rejected_batch_leaves_table_unchanged(spark, sf001):
    run = Run(spark, sf001)
    bad = read_table(spark, sf001, "quote_bars").withColumn(
        "close", F.when(F.col("bar_interval") == "1d", F.lit(-1.0)).otherwise(F.col("close")))
    folder = tempfile.mkdtemp(prefix="bars-")
    for name in ("watchlist", "daily_summary", "price_ticks"):
        read_table(spark, sf001, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    bad.write.parquet(os.path.join(folder, "quote_bars.parquet"))
    run = Run(spark, folder, as_of=run.as_of)
    out, violations, ok = PD.load_daily(run)
    assert not ok and not violations.isEmpty()
    assert out.exceptAll(run.tables.daily_summary).isEmpty()


def test_empty_batch_fails(spark, sf001):
    with pytest.raises(PD.BatchRejected):
        PD.load_daily(Run(spark, sf001, as_of=dt.datetime(2000, 1, 1)))


def test_report_generation_keeps_failures_as_rows(spark, sf001):
    run = Run(spark, sf001)
    prompts = RP.report_prompts(reports.context_of(run))
    failing = sorted(r["symbol"] for r in prompts.select("symbol").collect())[0]

    # A made-up text generator that times out for one symbol and answers the rest.
    class Flaky:
        name = "flaky-test-writer"

        def __call__(self, prompt, snapshot):
            if snapshot["symbol"] == failing:
                raise TimeoutError("no answer in time")
            return "  Fine.  "

    out = {r["symbol"]: r for r in RP.generate_reports(prompts, Flaky()).collect()}
    assert out[failing]["error"].startswith("TimeoutError") and out[failing]["report"] == ""
    others = [r for s, r in out.items() if s != failing]
    assert others and all(r["report"] == "Fine." and r["error"] is None and r["model"] == "flaky-test-writer"
                          for r in others)
    assert len(out) == prompts.count()


def test_prompt_formats_numbers(spark):
    ctx = spark.createDataFrame(
        [("A", (Decimal("1234.5"), None, None, "BULLISH", Decimal("0"), 1234567),
          (dt.date(2026, 11, 30), None, None, None, None, Decimal("-1.5")), [], None,
          (Decimal("1"), Decimal("2"), Decimal("3.25"), "UP"), None)],
        "symbol string, snapshot struct<price: decimal(12,4), ma5: decimal(12,4), ma20: decimal(12,4), "
        "ma5_signal: string, pct_change: decimal(12,4), volume: bigint>, daily struct<date: date, "
        "open: decimal(12,4), high: decimal(12,4), low: decimal(12,4), close: decimal(12,4), "
        "daily_return: decimal(8,4)>, headlines array<struct<headline: string, sentiment: string, "
        "confidence: decimal(6,4)>>, nn_sentiment struct<avg_positive: decimal(6,3), avg_negative: decimal(6,3), "
        "avg_confidence: decimal(6,3), dominant: string>, forecast struct<current_price: decimal(12,4), "
        "predicted_price: decimal(12,4), predicted_change: decimal(8,4), direction: string>, "
        "direction struct<direction: string, confidence: decimal(6,4), prob_up: decimal(6,4), prob_down: decimal(6,4)>")
    prompt = RP.report_prompts(ctx).first()["prompt"]
    assert "last = 1,234.50" in prompt and "average of 5 ticks" not in prompt
    assert "change today = -1.5%" in prompt and "shares traded = 1,234,567" in prompt
    assert "next price = 2.00\nexpected change = 3.2%\ndirection by price = up" in prompt and "classifier" not in prompt
    empty = ctx.select("symbol", *[F.lit(None).cast(ctx.schema[c].dataType).alias(c) for c in ctx.columns if c != "symbol"])
    assert RP.report_prompts(empty).first()["prompt"].count("nothing known") == 3


def test_failed_mart_tests_halt_the_batch(spark, sf001):
    steps = [tuple(r) for r in nightly.nightly_run(spark, sf001).collect()]
    assert [s[0] for s in steps] == list(range(1, 7))
    assert steps[-1][1:] == ("mart_quality_checks", 14, "failed")
    assert {s[3] for s in steps[:-1]} == {"ok"}


def test_status_report_probes(spark, sf001):
    import json
    rows = nightly.nightly_status_report(spark, sf001).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r["section"], []).append((r["position"], json.loads(r["row_json"])))
    assert len(sections) == 13
    for name, items in sections.items():
        assert sorted(p for p, _ in items) == list(range(1, len(items) + 1)), name
    ticks = read_table(spark, sf001, "price_ticks").count()
    assert sections["bronze_rows"][0][1]["rows"] == ticks
    assert len(sections["daily_summary"]) == 5 and len(sections["sentiment_scores"]) == 10
    assert len(sections["analyst_reports"]) == 6
    assert all(len(item["report"]) <= 150 for _, item in sections["analyst_reports"])
    newest = max(r["generated_at"] for r in read_table(spark, sf001, "analyst_reports").collect()
                 if r["generated_at"] is not None)
    first = dict(sections["analyst_reports"])[1]
    assert first["generated_at"].startswith(newest.strftime("%Y-%m-%dT%H:%M"))


def test_standardizer_and_forecast_errors_are_kept(spark, sf001):
    import tempfile
    from tidemark.operators.models import load_standardizer
    from tidemark.plans import models
    out = tempfile.mkdtemp(prefix="models-")
    models.standardize_features(spark, sf001, output_dir=out)
    meta = load_standardizer(os.path.join(out, "direction_standardizer"))
    assert len(meta["mean"]) == 6 and len(meta["scale"]) == 6
    forecasts = models.price_forecast_job(spark, sf001, output_dir=out)
    errors = spark.read.parquet(os.path.join(out, "forecast_test_errors"))
    assert errors.count() == forecasts.count()
