-- Bars that end after the next bar of the same symbol and interval starts.
WITH b AS (
    SELECT symbol, bar_interval, bar_time,
        bar_time + CASE bar_interval WHEN '1m' THEN INTERVAL 1 MINUTE WHEN '1d' THEN INTERVAL 1 DAY END AS bar_end
    FROM quote_bars
), n AS (
    SELECT *, lead(bar_time) OVER (PARTITION BY symbol, bar_interval ORDER BY bar_time, bar_end) AS next_start FROM b
)
SELECT symbol, bar_interval, bar_time FROM n
WHERE bar_time IS NULL OR bar_end IS NULL OR bar_time > bar_end OR (next_start IS NOT NULL AND bar_end > next_start)
