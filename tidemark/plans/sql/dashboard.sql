-- Snapshot symbols with the newest sentiment, forecast, direction call and report.
WITH silver AS ({silver}),
snap AS (
    SELECT symbol, price, ma5, ma20, CASE WHEN price > ma5 THEN 'BULLISH' ELSE 'BEARISH' END AS ma5_signal, pct_change
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC) AS rn FROM silver) WHERE rn = 1
),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY analyzed_at DESC NULLS FIRST, id DESC) AS rn FROM headline_scores) WHERE rn = 1),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY predicted_at DESC NULLS FIRST, id DESC) AS rn FROM price_forecasts) WHERE rn = 1),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY predicted_at DESC NULLS FIRST, id DESC) AS rn FROM direction_calls) WHERE rn = 1),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY generated_at DESC NULLS FIRST, id DESC) AS rn FROM analyst_reports) WHERE rn = 1)
SELECT snap.symbol, snap.price, snap.ma5, snap.ma20, snap.ma5_signal, snap.pct_change,
    s.sentiment, s.confidence AS sentiment_confidence, f.predicted_direction AS lstm_direction,
    f.predicted_change AS lstm_change, d.predicted_dir AS nn_direction, r.report AS llm_report
FROM snap LEFT JOIN s ON s.symbol = snap.symbol LEFT JOIN f ON f.symbol = snap.symbol
    LEFT JOIN d ON d.symbol = snap.symbol LEFT JOIN r ON r.symbol = snap.symbol
