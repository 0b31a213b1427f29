-- Symbol set differences between the watchlist and the daily summary.
SELECT 'a_minus_b' AS side, symbol FROM (SELECT symbol FROM watchlist EXCEPT SELECT symbol FROM daily_summary)
UNION ALL SELECT 'b_minus_a', symbol FROM (SELECT symbol FROM daily_summary EXCEPT SELECT symbol FROM watchlist)
