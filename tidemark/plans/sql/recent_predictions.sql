-- Five newest forecasts per symbol with the newest direction call and accuracy figures.
WITH top AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY predicted_at DESC NULLS FIRST, id DESC) AS rn
                   FROM price_forecasts) WHERE rn <= 5
), dir AS (
    SELECT symbol, predicted_dir, confidence FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY predicted_at DESC NULLS FIRST, id DESC) AS rn FROM direction_calls
    ) WHERE rn = 1
), acc AS (
    SELECT symbol, count(*) AS total, count(*) FILTER (WHERE direction_correct) AS c,
        CASE WHEN count(price_error) = 0 THEN NULL ELSE
          CAST(CAST(sign(sum(price_error)) * ((CAST(abs(sum(price_error)) * 20000 AS HUGEINT) + 100 * count(price_error)) // (200 * count(price_error))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_error
    FROM price_forecasts WHERE evaluated_at IS NOT NULL GROUP BY symbol
)
SELECT t.symbol, CAST(t.rn AS INTEGER) AS position, t.id, t.current_price, t.predicted_price, t.predicted_direction,
    t.actual_price, t.direction_correct, t.predicted_at, d.predicted_dir AS nn_direction, d.confidence AS nn_confidence,
    coalesce(a.total, 0) AS total, CASE WHEN a.c > 0 THEN a.c END AS correct, a.avg_error
FROM top t LEFT JOIN dir d ON d.symbol = t.symbol LEFT JOIN acc a ON a.symbol = t.symbol
