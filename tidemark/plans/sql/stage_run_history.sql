-- A run starts after a gap of more than a minute in its log.
WITH times AS (
    SELECT 'headline_scores' AS stage, analyzed_at AS t FROM headline_scores
    UNION ALL SELECT 'learned_scores', analyzed_at FROM learned_scores
    UNION ALL SELECT 'direction_calls', predicted_at FROM direction_calls
    UNION ALL SELECT 'analyst_reports', generated_at FROM analyst_reports
    UNION ALL SELECT 'price_forecasts', predicted_at FROM price_forecasts
), gaps AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY stage ORDER BY t) > INTERVAL 1 MINUTE, TRUE) AS starts
    FROM times WHERE t IS NOT NULL
), numbered AS (
    SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY stage ORDER BY t) AS run FROM gaps
), runs AS (
    SELECT stage, min(t) AS started_at, max(t) AS ended_at, count(*) AS rows_written FROM numbered GROUP BY stage, run
)
SELECT *, lead(stage) OVER w AS next_stage, coalesce(ended_at > lead(started_at) OVER w, FALSE) AS overlaps_next
FROM runs WINDOW w AS (ORDER BY started_at, ended_at, stage)
