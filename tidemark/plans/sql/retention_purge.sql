-- Bronze ticks ingested at or after the run time minus 3 days, or with no ingest time.
WITH run AS (SELECT CAST(date_trunc('day', timezone('UTC', max(event_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of, CAST(timezone('UTC', max(event_time)) AS DATE) AS run_date FROM price_ticks)
SELECT t.* FROM price_ticks t, run
WHERE t.ingested_at IS NULL OR timezone('UTC', t.ingested_at) >= run.as_of - INTERVAL 3 DAY
