-- Daily rows with the day category of their return.
SELECT id, symbol, date, open, high, low, close, volume, daily_return,
    CASE WHEN daily_return > 2 THEN 'strong_up' WHEN daily_return > 0 THEN 'up' WHEN daily_return = 0 THEN 'flat' WHEN daily_return > -2 THEN 'down' ELSE 'strong_down' END AS day_category
FROM daily_summary
