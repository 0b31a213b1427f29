-- Change of every symbol per period, then one row per sector and period of the calendar.
WITH kinds(period_type) AS (VALUES ('month'), ('quarter'), ('year')),
days AS (SELECT DISTINCT date FROM daily_summary),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM days),
calendar AS (
    SELECT DISTINCT period_type, CAST(date_trunc(period_type, d) AS DATE) AS period_start
    FROM kinds, (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM span)
), changes AS (
    SELECT symbol, period_type, CAST(date_trunc(period_type, date) AS DATE) AS period_start,
        first(open ORDER BY date, id) AS o, last(close ORDER BY date, id) AS c
    FROM daily_summary, kinds WHERE open > 0 AND close > 0 GROUP BY ALL
), placed AS (
    SELECT w.sector, x.*, CAST(c - o AS DOUBLE) / o * 100 AS change FROM changes x LEFT JOIN (
        SELECT symbol, sector FROM watchlist QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY id) = 1) w USING (symbol)
), sectors AS (SELECT sector FROM watchlist UNION SELECT sector FROM placed)
SELECT s.sector, k.period_type, k.period_start, count(p.symbol) AS symbols, count(*) FILTER (p.change > 0) AS rising,
    avg(p.change) AS avg_change, first(p.symbol ORDER BY p.change DESC, p.symbol) AS best_symbol,
    first(p.symbol ORDER BY p.change, p.symbol) AS worst_symbol
FROM sectors s CROSS JOIN calendar k LEFT JOIN placed p ON p.sector IS NOT DISTINCT FROM s.sector
    AND p.period_type = k.period_type AND p.period_start = k.period_start
GROUP BY s.sector, k.period_type, k.period_start
