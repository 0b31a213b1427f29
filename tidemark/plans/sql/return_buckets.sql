-- Equal-width return buckets over [-10, 10) in 20 steps, with underflow 0 and overflow 21.
SELECT id, daily_return,
    CASE WHEN daily_return IS NULL THEN NULL WHEN daily_return < -10 THEN 0 WHEN daily_return >= 10 THEN 21
         ELSE CAST(floor(daily_return + 10) AS BIGINT) + 1 END AS bucket
FROM daily_summary
