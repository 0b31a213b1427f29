-- Silver ticks: clean, keep the lowest id per (symbol, event_time), then
-- 5/20-row moving averages and tick changes rounded half up with integer math.
WITH clean AS (
    SELECT * FROM price_ticks WHERE price > 0 AND volume > 0
), dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, event_time ORDER BY id) AS rn FROM clean
    ) WHERE rn = 1
), win AS (
    SELECT *,
        CAST(sum(price) OVER w5 * 10000 AS HUGEINT) AS s5, count(*) OVER w5 AS n5,
        CAST(sum(price) OVER w20 * 10000 AS HUGEINT) AS s20, count(*) OVER w20 AS n20,
        lag(price) OVER (PARTITION BY symbol ORDER BY event_time) AS prev
    FROM dedup
    WINDOW w5 AS (PARTITION BY symbol ORDER BY event_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w20 AS (PARTITION BY symbol ORDER BY event_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), units AS (
    SELECT *,
        CAST((price - prev) * 1000000 AS HUGEINT) AS num_u,
        CAST(prev * 10000 AS HUGEINT) AS den_u
    FROM win
)
SELECT id, symbol, price, open, high, low, volume, market_cap, event_time, ingested_at,
    CAST(CAST(sign(s5) * ((2 * abs(s5) + n5) // (2 * n5)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) AS ma5,
    CAST(CAST(sign(s20) * ((2 * abs(s20) + n20) // (2 * n20)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) AS ma20,
    CAST(price - prev AS DECIMAL(12,4)) AS price_change,
    CAST(CAST(sign(num_u) * ((2 * abs(num_u) * 10000 + den_u) // (2 * den_u)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(12,4)) AS pct_change,
    (SELECT CAST(date_trunc('day', timezone('UTC', max(event_time))) + INTERVAL 1 DAY AS TIMESTAMP)
     FROM price_ticks) AS processed_at,
    'silver' AS layer
FROM units
