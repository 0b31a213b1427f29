-- Share of right signals per symbol and log, judged by the newest silver tick within a day after the signal.
WITH silver AS ({silver}), run AS (SELECT CAST(date_trunc('day', timezone('UTC', max(event_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of FROM price_ticks),
calls AS (
    SELECT symbol, 'price_forecasts' AS source, predicted_direction AS signal, predicted_at AS called_at FROM price_forecasts
    UNION ALL SELECT symbol, 'direction_calls', predicted_dir, predicted_at FROM direction_calls
    UNION ALL SELECT symbol, 'headline_scores', sentiment, analyzed_at FROM headline_scores
    UNION ALL SELECT symbol, 'learned_scores', nn_sentiment, analyzed_at FROM learned_scores
), numbered AS (
    SELECT row_number() OVER () AS call, symbol, source, called_at,
        CASE WHEN signal IN ('UP', 'POSITIVE') THEN 'UP' WHEN signal IN ('DOWN', 'NEGATIVE') THEN 'DOWN' END AS direction
    FROM calls, run WHERE symbol IS NOT NULL AND timezone('UTC', called_at) < run.as_of - INTERVAL 1 DAY
), priced AS (
    SELECT n.call, any_value(n.symbol) AS symbol, any_value(n.source) AS source, any_value(n.direction) AS direction,
        arg_max(s.price, s.event_time) FILTER (s.event_time <= n.called_at) AS base,
        arg_max(s.price, s.event_time) FILTER (s.event_time > n.called_at) AS actual
    FROM numbered n JOIN silver s ON s.symbol = n.symbol AND s.event_time <= n.called_at + INTERVAL 1 DAY
    WHERE n.direction IS NOT NULL GROUP BY n.call
)
SELECT symbol, source, count(*) AS graded,
    count(*) FILTER (direction = CASE WHEN actual > base THEN 'UP' ELSE 'DOWN' END) AS correct,
    count(*) FILTER (actual > base) AS rises,
    CAST((count(*) FILTER (direction = CASE WHEN actual > base THEN 'UP' ELSE 'DOWN' END) * 2000 + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.1 AS correct_pct
FROM priced WHERE base IS NOT NULL AND actual IS NOT NULL GROUP BY symbol, source
