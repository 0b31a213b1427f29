-- MD5 surrogate key of symbol and date.
SELECT id, symbol, date,
    md5(coalesce(symbol, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime(date, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_')) AS sk
FROM daily_summary
