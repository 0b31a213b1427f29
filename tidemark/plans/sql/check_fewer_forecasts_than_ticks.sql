-- Symbols whose forecast rows are not fewer than their tick rows.
WITH a AS (SELECT symbol, count(*) AS n FROM price_forecasts GROUP BY symbol),
b AS (SELECT symbol, count(*) AS n FROM price_ticks GROUP BY symbol),
j AS (SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.n, 0) AS a, coalesce(b.n, 0) AS b
      FROM a FULL OUTER JOIN b ON a.symbol = b.symbol)
SELECT symbol, a, b, CASE WHEN a = b THEN 1 ELSE a - b END AS excess FROM j WHERE a >= b
