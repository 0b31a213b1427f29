-- Totals of one grading run: forecasts evaluated, correct calls, percent correct (1 place).
WITH graded AS (
    WITH silver AS ({silver}), run AS (SELECT CAST(date_trunc('day', timezone('UTC', max(event_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of FROM price_ticks),
    pending AS (
        SELECT f.id, f.symbol, f.current_price, f.predicted_price, f.predicted_direction, f.predicted_at
        FROM price_forecasts f, run
        WHERE f.evaluated_at IS NULL AND timezone('UTC', f.predicted_at) < run.as_of - INTERVAL 1 DAY
    ), hit AS (
        SELECT p.id, arg_min(s.price, s.event_time) AS actual_price
        FROM pending p JOIN silver s ON s.symbol = p.symbol AND s.event_time > p.predicted_at
            AND s.event_time < p.predicted_at + INTERVAL 2 DAY
        GROUP BY p.id
    ), g AS (
        SELECT p.*, h.actual_price, CASE WHEN h.actual_price > p.current_price THEN 'UP' ELSE 'DOWN' END AS actual_dir,
            CAST(abs(p.predicted_price - h.actual_price) * 10000 AS HUGEINT) AS err_u,
            CAST(h.actual_price * 10000 AS HUGEINT) AS act_u
        FROM pending p JOIN hit h ON h.id = p.id
    )
    SELECT g.id, g.symbol, g.actual_price, g.actual_dir AS actual_direction,
        CAST(abs(g.predicted_price - g.actual_price) AS DECIMAL(12,4)) AS price_error,
        CAST(CAST((2 * g.err_u * 1000000 + g.act_u) // (2 * g.act_u) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(8,4)) AS pct_error,
        coalesce(g.predicted_direction = g.actual_dir, FALSE) AS direction_correct,
        run.as_of AS evaluated_at
    FROM g, run
)
SELECT count(*) AS evaluated, count(*) FILTER (WHERE direction_correct) AS correct,
    CAST(CASE WHEN count(*) = 0 THEN NULL
         ELSE round(CAST(count(*) FILTER (WHERE direction_correct) AS DECIMAL(20,0)) * 100 / count(*), 1) END AS DECIMAL(5,1)) AS pct_correct
FROM graded
