-- Union of the stored tables whose names match '%_scores' (headline_scores, learned_scores), tagged by table.
SELECT 'headline_scores' AS source_table, id, symbol, headline, sentiment, score_neg, score_neu, score_pos, confidence,
    analyzed_at, CAST(NULL AS BIGINT) AS sentiment_id, CAST(NULL AS VARCHAR) AS nn_sentiment,
    CAST(NULL AS DECIMAL(6,4)) AS nn_confidence, CAST(NULL AS DECIMAL(6,4)) AS score_negative,
    CAST(NULL AS DECIMAL(6,4)) AS score_neutral, CAST(NULL AS DECIMAL(6,4)) AS score_positive
FROM headline_scores
UNION ALL
SELECT 'learned_scores', id, symbol, headline, NULL, NULL, NULL, NULL, NULL, analyzed_at, sentiment_id, nn_sentiment,
    nn_confidence, score_negative, score_neutral, score_positive
FROM learned_scores
