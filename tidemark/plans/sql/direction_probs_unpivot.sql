-- Direction call probabilities as (field, text value) rows.
SELECT id, symbol, 'confidence' AS field, CAST(confidence AS VARCHAR) AS value FROM direction_calls
UNION ALL SELECT id, symbol, 'prob_up', CAST(prob_up AS VARCHAR) FROM direction_calls
UNION ALL SELECT id, symbol, 'prob_down', CAST(prob_down AS VARCHAR) FROM direction_calls
