-- Per watchlist symbol: evaluated forecasts, correct calls (NULL when none) and mean error at 2 places.
WITH e AS (SELECT * FROM price_forecasts WHERE evaluated_at IS NOT NULL),
a AS (SELECT symbol, count(*) AS total, count(*) FILTER (WHERE direction_correct) AS c,
        CASE WHEN count(price_error) = 0 THEN NULL ELSE
          CAST(CAST(sign(sum(price_error)) * ((CAST(abs(sum(price_error)) * 20000 AS HUGEINT) + 100 * count(price_error)) // (200 * count(price_error))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_error
      FROM e GROUP BY symbol)
SELECT w.symbol, coalesce(a.total, 0) AS total, CASE WHEN a.c > 0 THEN a.c END AS correct, a.avg_error
FROM watchlist w LEFT JOIN a ON a.symbol = w.symbol
