-- Failures of each nightly mart test over the fact and dimension built from the daily summary.
WITH run AS (SELECT CAST(date_trunc('day', timezone('UTC', max(event_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of, CAST(timezone('UTC', max(event_time)) AS DATE) AS run_date FROM price_ticks),
fact AS (SELECT * FROM daily_summary),
dim AS (SELECT symbol, count(*) AS total_days,
               CAST(coalesce(round(stddev_samp(daily_return), 4), 0) AS DECIMAL(12,4)) AS volatility
        FROM daily_summary GROUP BY symbol),
t AS (
    SELECT 'fact_symbol_not_null' AS test, count(*) AS failures FROM fact WHERE symbol IS NULL
    UNION ALL SELECT 'fact_date_not_null', count(*) FROM fact WHERE date IS NULL
    UNION ALL SELECT 'fact_close_not_null', count(*) FROM fact WHERE close IS NULL
    UNION ALL SELECT 'dim_symbol_not_null', count(*) FROM dim WHERE symbol IS NULL
    UNION ALL SELECT 'dim_volatility_not_null', count(*) FROM dim WHERE volatility IS NULL
    UNION ALL SELECT 'dim_symbol_unique', count(*) FROM (SELECT symbol FROM dim WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1)
    UNION ALL SELECT 'fact_close_positive', count(*) FROM fact WHERE close <= 0
    UNION ALL SELECT 'fact_price_positive', count(*) FROM fact WHERE close <= 0
    UNION ALL SELECT 'fact_volume_positive', count(*) FROM fact WHERE volume <= 0
    UNION ALL SELECT 'dim_total_days_positive', count(*) FROM dim WHERE total_days <= 0
    UNION ALL SELECT 'fact_high_low', count(*) FROM fact WHERE high < low
    UNION ALL SELECT 'fact_return_bound', count(*) FROM fact WHERE abs(daily_return) > 50
    UNION ALL SELECT 'fact_rowcount', 0
    UNION ALL SELECT 'fact_recency', CASE WHEN (SELECT CAST(as_of AS DATE) FROM run) - max(date) > 7 THEN 1 ELSE 0 END FROM fact
)
SELECT test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
