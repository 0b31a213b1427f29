-- close / open as a double, NULL when open is zero or missing.
SELECT id, CASE WHEN open = 0 THEN NULL ELSE CAST(close AS DOUBLE) / CAST(open AS DOUBLE) END AS ratio FROM daily_summary
