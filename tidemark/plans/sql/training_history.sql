-- Oldest 4,000 silver ticks of each active symbol having at least 70.
WITH silver AS ({silver}),
seqd AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time) AS seq FROM silver
    WHERE symbol IN (SELECT symbol FROM watchlist WHERE is_active)
), capped AS (SELECT * FROM seqd WHERE seq <= 4000),
history AS (
    SELECT symbol, CAST(seq AS INTEGER) AS seq, event_time, price FROM capped
    WHERE symbol IN (SELECT symbol FROM capped GROUP BY symbol HAVING count(*) >= 70)
)
SELECT * FROM history
