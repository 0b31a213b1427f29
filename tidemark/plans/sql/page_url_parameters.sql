-- The first value of each parameter, NULL when absent or empty.
SELECT page_id, nullif(regexp_extract(url, '[?&]page=([^&]*)', 1), '') AS page,
    nullif(regexp_extract(url, '[?&]ref=([^&]*)', 1), '') AS ref,
    nullif(regexp_extract(url, '[?&]utm_source=([^&]*)', 1), '') AS utm_source
FROM pages
