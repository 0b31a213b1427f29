-- Lexicon label counts per symbol.
SELECT symbol,
    count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive_count,
    count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral_count,
    count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative_count
FROM headline_scores GROUP BY symbol
