-- Daily rows with a return outside [-50, 50].
SELECT id, symbol, date, daily_return FROM daily_summary WHERE daily_return < -50 OR daily_return > 50
