"""Backfill of the daily summary in a warehouse that later runs go on with."""

import os
import tempfile

from tidemark.functions.timecols import utc_date
from tidemark.plans.context import Run
from tidemark.plans.daily import backfill_daily_summary
from tidemark.sources.tables import read_current


def test_rows_are_loaded_once_and_bad_ones_kept_apart(spark, odd):
    warehouse = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "warehouse")
    before = Run(spark, odd).tables.daily_summary
    found = backfill_daily_summary(spark, odd, output_dir=warehouse)
    loaded, bad = found.filter("loaded").count(), found.filter("NOT loaded").count()
    assert loaded and bad
    run = Run(spark, odd, output_dir=warehouse)
    after = run.tables.daily_summary
    assert after.count() == before.count() + loaded and before.exceptAll(after).isEmpty()
    new = after.join(before, "id", "left_anti")
    assert new.select("id").distinct().count() == loaded and new.filter("created_at IS NULL").isEmpty()
    quarantine = read_current(spark, warehouse, "daily_summary_quarantine")
    assert quarantine.count() == bad and quarantine.filter("broken_rules = ''").isEmpty()
    # Every day bar of an active symbol is in exactly one of the two tables.
    bars = (run.tables.quote_bars.filter("bar_interval = '1d'").select("symbol", utc_date("bar_time").alias("date")).distinct()
            .join(run.tables.watchlist.filter("is_active"), "symbol", "left_semi"))
    held = after.select("symbol", "date").unionAll(quarantine.select("symbol", "date"))
    assert bars.join(held, ["symbol", "date"], "left_anti").filter(f"date <= '{run.run_date}'").isEmpty()
    assert held.join(quarantine, ["symbol", "date"], "left_semi").count() == bad

    again = backfill_daily_summary(spark, odd, output_dir=warehouse)
    assert again.filter("loaded").isEmpty() and again.count() == bad
    assert Run(spark, odd, output_dir=warehouse).tables.daily_summary.count() == after.count()
