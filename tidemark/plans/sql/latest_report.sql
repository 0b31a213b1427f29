-- Newest report per symbol (NULL times first, ties to the higher id).
SELECT symbol, id, report, model, generated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY generated_at DESC NULLS FIRST, id DESC) AS rn
    FROM analyst_reports
) WHERE rn = 1
