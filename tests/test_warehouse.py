"""Nightly batches of separate applications that share one warehouse."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans.context import Run
from tidemark.plans.evaluation import forecast_evaluation

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
NIGHT = """
import json, sys
from tidemark.plans.nightly import nightly_run
from tidemark.plans.watchlist import apply_seed
from tidemark.plans.context import Run
from tidemark.session import build_session
tables, warehouse, as_of, symbol = sys.argv[1:]
spark = build_session(master="local[4]", shuffle_partitions=4, conf={
    "tidemark.output_dir": warehouse, "spark.checkpoint.dir": warehouse + "-checkpoints"})
spark.sparkContext.setLogLevel("ERROR")
apply_seed(Run(spark, tables, as_of), spark.createDataFrame([(symbol, "Made-up Co", "Energy")],
                                                            "symbol string, company string, sector string"))
rows = nightly_run(spark, tables, halt_on_failed_checks=False, as_of=as_of).collect()
print("STEPS", json.dumps({r["step"]: r["rows"] for r in rows}))
"""


def night(tables, warehouse, as_of, symbol):
    import json
    done = subprocess.run([sys.executable, "-c", NIGHT, tables, warehouse, as_of, symbol], cwd=ROOT, text=True,
                          capture_output=True, timeout=600, env={**os.environ, "PYTHONPATH": ROOT})
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(next(line for line in done.stdout.splitlines() if line.startswith("STEPS"))[6:])


@pytest.fixture(scope="module")
def two_nights(sf001):
    warehouse = os.path.join(tempfile.mkdtemp(prefix="nights-"), "warehouse")
    first = night(sf001, warehouse, "2026-12-01T00:00:00", "NEWA")
    models = {name: os.stat(os.path.join(warehouse, "models", name)).st_mtime_ns
              for name in os.listdir(os.path.join(warehouse, "models"))}
    second = night(sf001, warehouse, "2026-12-01T12:00:00", "NEWB")
    return warehouse, first, models, second


def test_no_forecast_is_graded_twice(spark, sf001, two_nights):
    warehouse, first, _, second = two_nights
    alone = forecast_evaluation(spark, sf001, as_of="2026-12-01T00:00:00")
    stored = Run(spark, sf001, output_dir=warehouse).tables.price_forecasts
    graded = stored.filter(F.col("evaluated_at") == F.lit("2026-12-01 00:00:00").cast("timestamp"))
    cols = ["id", "actual_price", "actual_direction", "price_error", "direction_correct"]
    assert first["forecast_evaluation"] == alone.count() > 0
    assert graded.select(cols).exceptAll(alone.select(cols)).isEmpty()
    again = stored.filter(F.col("evaluated_at") == F.lit("2026-12-01 12:00:00").cast("timestamp"))
    assert again.join(alone, "id", "left_semi").isEmpty()
    assert again.count() == second["forecast_evaluation"]
