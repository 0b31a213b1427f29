-- Newest 1-minute bar of the last five days per active symbol, as a tick at the run time.
WITH run AS (SELECT CAST(date_trunc('day', timezone('UTC', max(event_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of FROM price_ticks),
b AS (
    SELECT q.* FROM quote_bars q, run
    WHERE q.bar_interval = '1m' AND timezone('UTC', q.bar_time) >= run.as_of - INTERVAL 5 DAY
      AND timezone('UTC', q.bar_time) < run.as_of
), l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC) AS rn FROM b) WHERE rn = 1
)
SELECT l.symbol,
    CAST(round(CASE WHEN isnan(l.close) THEN NULL ELSE l.close END, 4) AS DECIMAL(12,4)) AS price,
    CAST(round(CASE WHEN isnan(l.open) THEN NULL ELSE l.open END, 4) AS DECIMAL(12,4)) AS open,
    CAST(round(CASE WHEN isnan(l.high) THEN NULL ELSE l.high END, 4) AS DECIMAL(12,4)) AS high,
    CAST(round(CASE WHEN isnan(l.low) THEN NULL ELSE l.low END, 4) AS DECIMAL(12,4)) AS low,
    l.volume, CAST(0 AS BIGINT) AS market_cap, run.as_of AS event_time, l.bar_time AS last_market_time
FROM l, run WHERE l.symbol IN (SELECT symbol FROM watchlist WHERE is_active)
