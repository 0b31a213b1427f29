-- Daily summary after upserting the run date's latest day bars of active symbols, when
-- no incoming row breaks a rule (otherwise unchanged). New rows have open id and created_at.
WITH run AS (SELECT CAST(timezone('UTC', max(event_time)) AS DATE) AS run_date FROM price_ticks),
bars AS (
    SELECT b.* FROM quote_bars b, run
    WHERE b.bar_interval = '1d' AND CAST(timezone('UTC', b.bar_time) AS DATE) <= run.run_date
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC) AS rn FROM bars) WHERE rn = 1
), incoming AS (
    SELECT l.symbol, run.run_date AS date,
        CAST(round(CASE WHEN isnan(l.open) THEN NULL ELSE l.open END, 4) AS DECIMAL(12,4)) AS open,
        CAST(round(CASE WHEN isnan(l.high) THEN NULL ELSE l.high END, 4) AS DECIMAL(12,4)) AS high,
        CAST(round(CASE WHEN isnan(l.low) THEN NULL ELSE l.low END, 4) AS DECIMAL(12,4)) AS low,
        CAST(round(CASE WHEN isnan(l.close) THEN NULL ELSE l.close END, 4) AS DECIMAL(12,4)) AS close,
        l.volume,
        CASE WHEN l.open IS NULL OR l.close IS NULL OR isnan(l.open) OR isnan(l.close) OR l.open = 0 THEN NULL
             ELSE CAST(round((l.close - l.open) / l.open * 100, 4) AS DECIMAL(8,4)) END AS daily_return
    FROM latest l, run WHERE l.symbol IN (SELECT symbol FROM watchlist WHERE is_active)
), bad AS (
    SELECT count(*) AS n FROM incoming
    WHERE close <= 0 OR high < low OR abs(daily_return) > 50 OR volume = 0
), upserted AS (
    SELECT d.id, d.symbol, d.date, d.open, d.high, d.low,
        coalesce2.close, coalesce2.volume, coalesce2.daily_return, d.created_at
    FROM daily_summary d
    LEFT JOIN incoming i ON i.symbol = d.symbol AND i.date = d.date
    CROSS JOIN LATERAL (SELECT
        CASE WHEN i.symbol IS NOT NULL THEN i.close ELSE d.close END AS close,
        CASE WHEN i.symbol IS NOT NULL THEN i.volume ELSE d.volume END AS volume,
        CASE WHEN i.symbol IS NOT NULL THEN i.daily_return ELSE d.daily_return END AS daily_return) coalesce2
    UNION ALL
    SELECT NULL, i.symbol, i.date, i.open, i.high, i.low, i.close, i.volume, i.daily_return, NULL
    FROM incoming i
    WHERE NOT EXISTS (SELECT 1 FROM daily_summary d WHERE d.symbol = i.symbol AND d.date = i.date)
)
SELECT * FROM upserted WHERE (SELECT n FROM bad) = 0
UNION ALL
SELECT * FROM daily_summary WHERE (SELECT n FROM bad) > 0
