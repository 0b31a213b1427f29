-- Ten newest raw ticks per symbol by ingest time, with the snapshot price and signal.
WITH silver AS ({silver}),
snap AS (
    SELECT symbol, price AS snap_price, CASE WHEN price > ma5 THEN 'BULLISH' ELSE 'BEARISH' END AS ma5_signal
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC) AS rn FROM silver) WHERE rn = 1
), top AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingested_at DESC NULLS FIRST, id DESC) AS rn
                   FROM price_ticks) WHERE rn <= 10
)
SELECT t.symbol, CAST(t.rn AS INTEGER) AS position, t.id, t.price, t.open, t.high, t.low, t.volume, t.event_time,
    t.ingested_at, s.snap_price, s.ma5_signal
FROM top t LEFT JOIN snap s ON s.symbol = t.symbol
