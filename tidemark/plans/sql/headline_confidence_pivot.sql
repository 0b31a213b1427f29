-- Different headlines per symbol at each confidence level.
SELECT symbol, count(DISTINCT headline) FILTER (confidence >= 0.5) AS headlines_50,
    count(DISTINCT headline) FILTER (confidence >= 0.7) AS headlines_70,
    count(DISTINCT headline) FILTER (confidence >= 0.9) AS headlines_90
FROM headline_scores GROUP BY symbol
