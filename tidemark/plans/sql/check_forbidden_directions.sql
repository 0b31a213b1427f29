-- Forbidden forecast direction values.
SELECT DISTINCT predicted_direction AS value FROM price_forecasts WHERE predicted_direction IN ('', 'FLAT', 'up', 'down')
