"""Physical-plan properties: no cartesian products, Python only where a model runs,
filters and column pruning reach the scans, bounded shuffles for silver."""

import importlib

import pytest

MODULES = ["refine", "daily", "quality", "reshape", "serving", "sentiment", "evaluation"]
PYTHON_ALLOWED = {"price_forecast_job", "report_generation"}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark, sf001):
    from tidemark.plans import serving
    plan = plan_of(serving.recent_sentiment(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
