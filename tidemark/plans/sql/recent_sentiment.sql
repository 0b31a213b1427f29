-- Five newest lexicon and five newest learned scores per symbol.
SELECT symbol, 'lexicon' AS method, CAST(rn AS INTEGER) AS position, id, headline, sentiment, confidence, analyzed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY analyzed_at DESC NULLS FIRST, id DESC) AS rn FROM headline_scores
) WHERE rn <= 5
UNION ALL
SELECT symbol, 'learned', CAST(rn AS INTEGER), id, headline, nn_sentiment, nn_confidence, analyzed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY analyzed_at DESC NULLS FIRST, id DESC) AS rn FROM learned_scores
) WHERE rn <= 5
