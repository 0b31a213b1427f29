"""Report calls with a time limit, and repeated runs that ask only for missing reports."""

import os
import tempfile
import time

from tidemark.plans.context import Run
from tidemark.plans.reports import write_reports


def slow_writer(broken):
    """A made-up text generator that, when broken, hangs for one symbol and fails for another."""
    def write(prompt, snapshot):
        if broken and prompt == "AAA":
            time.sleep(600)
        if broken and prompt == "BBB":
            raise ValueError("no words")
        return f" {prompt} is fine. "

    return write


def test_hanging_calls_end_and_a_rerun_fills_the_gaps(spark, odd):
    warehouse = os.path.join(tempfile.mkdtemp(prefix="reports-"), "warehouse")
    symbols = ["AAA", "BBB", *[f"S{k}" for k in range(20)]]
    prompts = spark.createDataFrame([(s, s, "{}") for s in symbols], "symbol string, prompt string, data_snapshot string").coalesce(1)

    def night(broken, as_of="2026-12-01T00:00:00"):
        rows = write_reports(Run(spark, odd, as_of, output_dir=warehouse), prompts, slow_writer(broken), seconds=3, parallel=5).collect()
        return {r["symbol"]: r for r in rows}

    began = time.monotonic()
    first = night(broken=True)
    assert time.monotonic() - began < 120 and first.keys() == set(symbols)
    assert {s: r["error"] for s, r in first.items() if r["error"]} == {
        "AAA": "TimeoutError: no answer within 3 seconds", "BBB": "ValueError: no words"}
    assert first["S7"]["report"] == "S7 is fine." and first["AAA"]["report"] == ""
    again = night(broken=False)
    assert {s: r["report"] for s, r in again.items()} == {"AAA": "AAA is fine.", "BBB": "BBB is fine."}
    assert night(broken=False) == {}
    assert night(broken=False, as_of="2026-12-02T00:00:00").keys() == set(symbols)
