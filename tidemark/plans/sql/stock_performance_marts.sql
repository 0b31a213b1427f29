-- Performance fact: category, running return, 5-day mean and deviation, daily rank.
SELECT symbol, date, open, high, low, close, volume, daily_return,
    CASE WHEN daily_return > 2 THEN 'strong_up' WHEN daily_return > 0 THEN 'up' WHEN daily_return = 0 THEN 'flat' WHEN daily_return > -2 THEN 'down' ELSE 'strong_down' END AS day_category,
    CAST(sum(daily_return) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,4)) AS cumulative_return,
    CAST(avg(daily_return) OVER w5 AS DOUBLE) AS avg_return_5d,
    stddev_samp(daily_return) OVER w5 AS volatility_5d,
    rank() OVER (PARTITION BY date ORDER BY daily_return DESC NULLS FIRST) AS daily_rank
FROM daily_summary
WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
