-- Symbols whose newest tick is more than one day before the run time.
WITH run AS (SELECT CAST(date_trunc('day', timezone('UTC', max(event_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of FROM price_ticks)
SELECT symbol, max(event_time) AS last_event_time FROM price_ticks GROUP BY symbol
HAVING timezone('UTC', max(event_time)) < (SELECT as_of FROM run) - INTERVAL 1 DAY
