-- Day bars of active symbols without a daily row, as daily rows, with the load rules they break.
WITH run AS (SELECT CAST(timezone('UTC', max(event_time)) AS DATE) AS run_date FROM price_ticks),
bars AS (
    SELECT symbol, CAST(timezone('UTC', bar_time) AS DATE) AS date, bar_time, volume,
        nullif(open, 'nan') AS open, nullif(high, 'nan') AS high,
        nullif(low, 'nan') AS low, nullif(close, 'nan') AS close
    FROM quote_bars WHERE bar_interval = '1d' AND symbol IN (SELECT symbol FROM watchlist WHERE is_active)
), latest AS (
    SELECT * FROM bars, run WHERE date <= run_date
        AND NOT EXISTS (SELECT 1 FROM daily_summary d WHERE d.symbol = bars.symbol AND d.date = bars.date)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_time DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
), rows AS (
    -- Doubles are rounded half up as they are written in decimals; NaN is none.
    SELECT symbol, date, round(TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(38,20)), 4) AS open, round(TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(38,20)), 4) AS high,
        round(TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(38,20)), 4) AS low, round(TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38,20)), 4) AS close, volume,
        round(TRY_CAST(CAST(CASE WHEN open <> 0 THEN (close - open) / open * 100 END AS VARCHAR) AS DECIMAL(38,20)), 4) AS daily_return
    FROM latest
)
SELECT *, concat_ws(',', CASE WHEN close <= 0 THEN 'close_not_positive' END, CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN abs(daily_return) > 50 THEN 'return_over_50' END, CASE WHEN volume = 0 THEN 'zero_volume' END) AS broken_rules,
    broken_rules = '' AS loaded
FROM rows
