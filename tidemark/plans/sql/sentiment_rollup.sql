-- Last day's learned scores per symbol: means at 3 places, modal label (ties to the smallest), row count.
WITH run AS (SELECT CAST(date_trunc('day', timezone('UTC', max(event_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of FROM price_ticks),
r AS (SELECT l.* FROM learned_scores l, run WHERE timezone('UTC', l.analyzed_at) > run.as_of - INTERVAL 1 DAY),
m AS (SELECT symbol, nn_sentiment, count(*) AS k FROM r WHERE nn_sentiment IS NOT NULL GROUP BY ALL),
dom AS (SELECT symbol, nn_sentiment AS dominant FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY k DESC, nn_sentiment) AS rn FROM m) WHERE rn = 1)
SELECT r.symbol,
    CASE WHEN count(score_positive) = 0 THEN NULL ELSE CAST(CAST(sign(sum(score_positive)) * ((CAST(abs(sum(score_positive)) * 20000 AS HUGEINT) + 10 * count(score_positive)) // (20 * count(score_positive))) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(6,3)) END AS avg_positive,
    CASE WHEN count(score_negative) = 0 THEN NULL ELSE CAST(CAST(sign(sum(score_negative)) * ((CAST(abs(sum(score_negative)) * 20000 AS HUGEINT) + 10 * count(score_negative)) // (20 * count(score_negative))) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(6,3)) END AS avg_negative,
    CASE WHEN count(nn_confidence) = 0 THEN NULL ELSE CAST(CAST(sign(sum(nn_confidence)) * ((CAST(abs(sum(nn_confidence)) * 20000 AS HUGEINT) + 10 * count(nn_confidence)) // (20 * count(nn_confidence))) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(6,3)) END AS avg_confidence,
    any_value(dom.dominant) AS dominant, count(*) AS scored
FROM r LEFT JOIN dom ON dom.symbol = r.symbol GROUP BY r.symbol
