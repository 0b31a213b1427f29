-- Repeated (symbol, interval, bar time) keys.
SELECT symbol, bar_interval, bar_time, count(*) AS n FROM quote_bars GROUP BY ALL HAVING count(*) > 1
