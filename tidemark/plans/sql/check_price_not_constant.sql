-- Symbols with exactly one distinct non-null tick price.
SELECT symbol, min(price) AS price, count(*) AS rows FROM price_ticks GROUP BY symbol HAVING count(DISTINCT price) = 1
