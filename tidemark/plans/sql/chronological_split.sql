-- First floor(0.8 m) samples of each symbol train, the rest test.
WITH silver AS ({silver}),
seqd AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time) AS seq FROM silver
    WHERE symbol IN (SELECT symbol FROM watchlist WHERE is_active)
), capped AS (SELECT * FROM seqd WHERE seq <= 4000),
history AS (
    SELECT symbol, CAST(seq AS INTEGER) AS seq, event_time, price FROM capped
    WHERE symbol IN (SELECT symbol FROM capped GROUP BY symbol HAVING count(*) >= 70)
), bounds AS (SELECT symbol, min(price) AS p_min, max(price) AS p_max FROM history GROUP BY symbol),
scaled AS (
    SELECT h.symbol, h.seq,
        CASE WHEN b.p_max = b.p_min THEN 0.0 ELSE CAST(h.price - b.p_min AS DOUBLE) / CAST(b.p_max - b.p_min AS DOUBLE) END AS scaled,
        b.p_min, b.p_max
    FROM history h JOIN bounds b ON b.symbol = h.symbol
), seqs AS (
    SELECT symbol, CAST(seq - 20 AS INTEGER) AS sample, win AS "window", scaled AS target FROM (
        SELECT *, list(scaled) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS win
        FROM scaled) WHERE seq > 20
)
SELECT symbol, sample, CASE WHEN sample <= floor(0.8 * max(sample) OVER (PARTITION BY symbol)) THEN 'train' ELSE 'test' END AS split
FROM seqs
