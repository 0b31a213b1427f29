-- Each stored daily row and each pre-load rule it breaks.
SELECT id, symbol, date, 'close_not_positive' AS rule FROM daily_summary WHERE close <= 0
UNION ALL SELECT id, symbol, date, 'high_below_low' FROM daily_summary WHERE high < low
UNION ALL SELECT id, symbol, date, 'return_over_50' FROM daily_summary WHERE abs(daily_return) > 50
UNION ALL SELECT id, symbol, date, 'zero_volume' FROM daily_summary WHERE volume = 0
