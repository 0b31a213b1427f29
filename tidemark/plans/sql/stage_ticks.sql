-- Silver ticks with UTC trade date and hour.
WITH silver AS ({silver})
SELECT symbol, price, open, high, low, volume, ma5, ma20, price_change, pct_change, event_time,
    CAST(timezone('UTC', event_time) AS DATE) AS trade_date,
    CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS trade_hour
FROM silver WHERE price > 0 AND volume > 0
