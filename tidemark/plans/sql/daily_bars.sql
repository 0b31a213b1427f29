-- Latest day bar per active symbol up to the run date, as a daily row.
WITH run AS (SELECT CAST(date_trunc('day', timezone('UTC', max(event_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of, CAST(timezone('UTC', max(event_time)) AS DATE) AS run_date FROM price_ticks),
bars AS (
    SELECT b.* FROM quote_bars b, run
    WHERE b.bar_interval = '1d' AND CAST(timezone('UTC', b.bar_time) AS DATE) <= run.run_date
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC) AS rn FROM bars) WHERE rn = 1
)
SELECT l.symbol, run.run_date AS date,
    CAST(round(CASE WHEN isnan(l.open) THEN NULL ELSE l.open END, 4) AS DECIMAL(12,4)) AS open,
    CAST(round(CASE WHEN isnan(l.high) THEN NULL ELSE l.high END, 4) AS DECIMAL(12,4)) AS high,
    CAST(round(CASE WHEN isnan(l.low) THEN NULL ELSE l.low END, 4) AS DECIMAL(12,4)) AS low,
    CAST(round(CASE WHEN isnan(l.close) THEN NULL ELSE l.close END, 4) AS DECIMAL(12,4)) AS close,
    l.volume,
    CASE WHEN l.open IS NULL OR l.close IS NULL OR isnan(l.open) OR isnan(l.close) OR l.open = 0 THEN NULL
         ELSE CAST(round((l.close - l.open) / l.open * 100, 4) AS DECIMAL(8,4)) END AS daily_return
FROM latest l, run
WHERE l.symbol IN (SELECT symbol FROM watchlist WHERE is_active)
