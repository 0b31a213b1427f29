-- Symbols whose share of non-null tick volume is below 0.99.
SELECT symbol, share FROM (SELECT symbol, count(volume) / count(*) AS share FROM price_ticks GROUP BY symbol)
WHERE share < 0.99 OR share > 1
