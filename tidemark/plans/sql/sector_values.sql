-- Watchlist sectors by frequency, ties by sector with NULL last.
SELECT sector, rows, CAST(row_number() OVER (ORDER BY rows DESC, sector ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT sector, count(*) AS rows FROM watchlist GROUP BY sector)
