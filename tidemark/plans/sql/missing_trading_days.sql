-- Weekdays inside each symbol's stored date span that have no daily row.
WITH spans AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM daily_summary GROUP BY symbol),
spine AS (SELECT symbol, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT s.symbol, s.date FROM spine s
WHERE isodow(s.date) <= 5
  AND NOT EXISTS (SELECT 1 FROM daily_summary d WHERE d.symbol = s.symbol AND d.date = s.date)
