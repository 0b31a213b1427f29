-- Error against the first silver tick of each horizon.
WITH silver AS ({silver}),
horizons(horizon, lo, hi) AS (VALUES ('0-1h', 0, 1), ('1-6h', 1, 6), ('6-24h', 6, 24), ('24-48h', 24, 48)),
done AS (
    SELECT *, row_number() OVER () AS n FROM price_forecasts WHERE evaluated_at IS NOT NULL AND predicted_at IS NOT NULL
), hit AS (
    SELECT d.n, h.horizon, arg_min(s.price, s.event_time) AS actual
    FROM done d CROSS JOIN horizons h JOIN silver s ON s.symbol = d.symbol AND s.event_time > d.predicted_at
        AND s.event_time >= d.predicted_at + INTERVAL 1 HOUR * h.lo AND s.event_time < d.predicted_at + INTERVAL 1 HOUR * h.hi
    GROUP BY d.n, h.horizon
)
SELECT symbol, model_type, CAST(date_trunc('week', timezone('UTC', predicted_at)) AS DATE) AS week, horizon,
    count(*) AS forecasts, avg(CAST(abs(predicted_price - actual) AS DOUBLE) / actual * 100) AS mean_abs_pct_error
FROM done JOIN hit USING (n) GROUP BY ALL
