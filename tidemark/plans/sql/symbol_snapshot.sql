-- Latest silver tick per symbol and its signal against ma5.
WITH silver AS ({silver})
SELECT symbol, price, ma5, ma20, pct_change, volume, event_time,
    CASE WHEN price > ma5 THEN 'BULLISH' ELSE 'BEARISH' END AS ma5_signal, processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC) AS rn FROM silver)
WHERE rn = 1
