-- One bar per key: a copy with the largest volume (copies of a key with equal volume are identical).
SELECT symbol, bar_interval, bar_time, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval, bar_time ORDER BY volume DESC NULLS LAST) AS rn
    FROM quote_bars
) WHERE rn = 1
