-- Direction features z-scored with the mean and population deviation of all samples.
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
),
st AS (
    SELECT avg(features[1]) AS m1, avg(features[2]) AS m2, avg(features[3]) AS m3, avg(features[4]) AS m4,
        avg(features[5]) AS m5, avg(features[6]) AS m6,
        coalesce(nullif(stddev_pop(features[1]), 0), 1) AS s1, coalesce(nullif(stddev_pop(features[2]), 0), 1) AS s2,
        coalesce(nullif(stddev_pop(features[3]), 0), 1) AS s3, coalesce(nullif(stddev_pop(features[4]), 0), 1) AS s4,
        coalesce(nullif(stddev_pop(features[5]), 0), 1) AS s5, coalesce(nullif(stddev_pop(features[6]), 0), 1) AS s6
    FROM feats
)
SELECT symbol, event_time,
    [(features[1] - m1) / s1, (features[2] - m2) / s2, (features[3] - m3) / s3, (features[4] - m4) / s4,
     (features[5] - m5) / s5, (features[6] - m6) / s6] AS z,
    label
FROM feats, st
