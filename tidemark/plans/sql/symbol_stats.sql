-- Per-symbol performance dimension.
SELECT symbol, count(*) AS total_days,
    CASE WHEN count(daily_return) = 0 THEN NULL ELSE CAST(CAST(sign(sum(daily_return)) * ((CAST(abs(sum(daily_return)) * 20000 AS HUGEINT) + count(daily_return)) // (2 * count(daily_return))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(12,4)) END AS avg_daily_return,
    CAST(max(daily_return) AS DECIMAL(12,4)) AS best_day,
    CAST(min(daily_return) AS DECIMAL(12,4)) AS worst_day,
    CAST(sum(daily_return) AS DECIMAL(12,4)) AS total_return,
    CAST(coalesce(round(stddev_samp(daily_return), 4), 0) AS DECIMAL(12,4)) AS volatility,
    count(*) FILTER (WHERE daily_return > 0) AS positive_days,
    count(*) FILTER (WHERE daily_return < 0) AS negative_days,
    max(date) AS last_updated
FROM daily_summary GROUP BY symbol
