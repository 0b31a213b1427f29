-- Inverse-frequency class weights over all direction samples.
WITH silver AS ({silver}),
usable AS (
    SELECT * FROM silver
    WHERE symbol IN (SELECT symbol FROM watchlist WHERE is_active)
      AND price_change IS NOT NULL AND ma5 IS NOT NULL AND ma20 IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time) AS rn FROM usable
), capped AS (
    SELECT *, lead(price) OVER (PARTITION BY symbol ORDER BY event_time) AS next_price FROM numbered WHERE rn <= 3000
), feats AS (
    SELECT symbol, event_time,
        [CAST(price_change AS DOUBLE), coalesce(CAST(pct_change AS DOUBLE), 0.0),
         CAST(ma5 AS DOUBLE) / CAST(price AS DOUBLE), CAST(ma20 AS DOUBLE) / CAST(price AS DOUBLE),
         coalesce(CAST(volume AS DOUBLE) / 1000000, 0.0),
         CASE WHEN ma20 = 0 THEN 0.0 ELSE (CAST(ma5 AS DOUBLE) - CAST(ma20 AS DOUBLE)) / CAST(ma20 AS DOUBLE) END] AS features,
        CASE WHEN next_price > price THEN 1 ELSE 0 END AS label
    FROM capped WHERE next_price IS NOT NULL
)
SELECT CAST(label AS INTEGER) AS label, count(*) AS samples,
    CAST(sum(count(*)) OVER () AS DOUBLE) / (2 * count(*)) AS weight
FROM feats GROUP BY label
