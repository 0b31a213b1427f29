-- Per date, the highest and lowest return; ties to the first symbol in byte order.
WITH r AS (SELECT * FROM daily_summary WHERE daily_return IS NOT NULL),
b AS (SELECT date, symbol, daily_return, row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, symbol) AS rn FROM r),
w AS (SELECT date, symbol, daily_return, row_number() OVER (PARTITION BY date ORDER BY daily_return ASC, symbol) AS rn FROM r)
SELECT b.date, b.symbol AS best_symbol, b.daily_return AS best_return,
       w.symbol AS worst_symbol, w.daily_return AS worst_return
FROM b JOIN w ON b.date = w.date AND b.rn = 1 AND w.rn = 1
