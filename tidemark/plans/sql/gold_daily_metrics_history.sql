-- The fullest row per symbol and date of the stored history and the new gold metrics.
WITH gold AS ({gold}),
both_sides AS (
    SELECT * EXCLUDE (id), id, 0 AS fresh FROM gold_history
    UNION ALL BY NAME SELECT *, NULL AS id, 1 AS fresh FROM gold
)
SELECT * EXCLUDE (id, fresh) FROM both_sides
QUALIFY row_number() OVER (PARTITION BY symbol, date
    ORDER BY coalesce(tick_count, 0) DESC, fresh DESC, id DESC NULLS LAST) = 1
