-- Each date's symbols ordered by return, highest first.
SELECT date,
    CAST(row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, symbol, id) AS INTEGER) AS position,
    symbol, daily_return, CASE WHEN daily_return >= 0 THEN 'up' ELSE 'down' END AS direction
FROM daily_summary WHERE daily_return IS NOT NULL
