-- Per symbol over evaluated forecasts: count, correct calls, mean error (4 places), accuracy percent (1 place).
SELECT symbol, count(*) AS total_predictions, count(*) FILTER (WHERE direction_correct) AS correct,
    CASE WHEN count(price_error) = 0 THEN NULL ELSE
      CAST(CAST(sign(sum(price_error)) * ((CAST(abs(sum(price_error)) * 20000 AS HUGEINT) + count(price_error)) // (2 * count(price_error))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(12,4)) END AS avg_price_error,
    CAST(round(CAST(count(*) FILTER (WHERE direction_correct) AS DECIMAL(20,0)) * 100 / count(*), 1) AS DECIMAL(5,1)) AS direction_accuracy_pct
FROM price_forecasts WHERE evaluated_at IS NOT NULL GROUP BY symbol
