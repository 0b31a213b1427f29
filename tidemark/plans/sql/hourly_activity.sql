-- Per symbol and UTC hour of day: ticks, total volume, mean absolute percent change (half up, 4 places).
WITH silver AS ({silver}),
s AS (SELECT symbol, CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS trade_hour, volume, abs(pct_change) AS a FROM silver)
SELECT symbol, trade_hour, count(*) AS ticks, CAST(sum(volume) AS BIGINT) AS total_volume,
    CASE WHEN count(a) = 0 THEN NULL ELSE
      CAST(CAST((CAST(sum(a) * 20000 AS HUGEINT) + count(a)) // (2 * count(a)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(12,4)) END AS avg_abs_pct_change
FROM s GROUP BY symbol, trade_hour
