-- (symbol, rows) pairs found in one score log only.
WITH a AS (SELECT symbol, count(*) AS n FROM headline_scores GROUP BY symbol),
b AS (SELECT symbol, count(*) AS n FROM learned_scores GROUP BY symbol)
SELECT 'a_only' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'b_only', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
