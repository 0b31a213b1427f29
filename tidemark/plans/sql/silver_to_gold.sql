-- Gold daily metrics per (symbol, UTC date) from silver ticks.
WITH silver AS ({silver}),
d AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS date FROM silver)
SELECT symbol, date,
    arg_min(price, event_time) AS open, max(high) AS high, min(low) AS low,
    arg_max(price, event_time) AS close,
    CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count,
    CASE WHEN count(pct_change) = 0 THEN NULL ELSE
      CAST(CAST(sign(sum(pct_change)) * ((CAST(abs(sum(pct_change)) * 20000 AS HUGEINT) + count(pct_change)) // (2 * count(pct_change))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(12,4)) END AS avg_pct_change,
    stddev_samp(price) AS price_volatility,
    arg_max(ma5, event_time) AS ma5, arg_max(ma20, event_time) AS ma20,
    max(processed_at) AS processed_at
FROM d GROUP BY symbol, date
