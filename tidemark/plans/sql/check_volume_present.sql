-- Symbols whose daily rows hold no volume value.
SELECT symbol, count(*) AS rows FROM daily_summary GROUP BY symbol HAVING count(volume) = 0
