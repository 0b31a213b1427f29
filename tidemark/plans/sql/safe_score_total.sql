-- Sum of the learned class scores with NULL as 0.
SELECT id, CAST(coalesce(score_negative, 0) + coalesce(score_neutral, 0) + coalesce(score_positive, 0) AS DECIMAL(8,4)) AS total
FROM learned_scores
