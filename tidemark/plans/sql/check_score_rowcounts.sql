-- Per symbol, differing row counts between the lexicon and learned score logs.
WITH a AS (SELECT symbol, count(*) AS n FROM headline_scores GROUP BY symbol),
b AS (SELECT symbol, count(*) AS n FROM learned_scores GROUP BY symbol),
j AS (SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.n, 0) AS a, coalesce(b.n, 0) AS b
      FROM a FULL OUTER JOIN b ON a.symbol = b.symbol)
SELECT symbol, a, b, abs(a - b) AS diff FROM j WHERE a <> b
