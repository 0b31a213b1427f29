-- Lexicon scores of every stored headline.
WITH t AS (
    SELECT id, list_distinct(list_filter(regexp_split_to_array(lower(headline), '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+'), lambda x: x <> '')) AS toks
    FROM headline_scores
), c AS (
    SELECT id,
        len(list_intersect(toks, ['surges', 'beats', 'jump', 'grows', 'raises', 'upgrade', 'record', 'high', 'breakthrough', 'boosts', 'confidence', 'exceeds', 'rallies', 'strong', 'revenue', 'growth', 'profit', 'dividend', 'partnership'])) AS p,
        len(list_intersect(toks, ['plunges', 'misses', 'falls', 'tumble', 'loss', 'warning', 'downgrade', 'layoffs', 'investigation', 'concerns', 'lost', 'disruptions', 'cuts', 'low', 'collapse', 'disappointing', 'weak', 'hurt', 'restructuring'])) AS n
    FROM t
), s AS (
    SELECT id, p, n, CAST(greatest(p, n) AS DECIMAL(18,6)) * 10 / (10 * (p + n) + 1) AS cx, greatest(p, n) AS top FROM c
), r AS (
    SELECT id, p, n,
        -- c = 10*top / (10*(p+n)+1); round half up to 4 places with integer arithmetic
        CAST(((2 * 100000 * top) + (10 * (p + n) + 1)) // (2 * (10 * (p + n) + 1)) AS DECIMAL(18,0)) * 0.0001 AS c4,
        CAST(((2 * 10000 * (10 * (p + n) + 1 - 10 * top)) + (10 * (p + n) + 1)) // (2 * (10 * (p + n) + 1)) AS DECIMAL(18,0)) * 0.0001 AS one_minus_c4
    FROM s
)
SELECT id,
    CASE WHEN p > n THEN 'POSITIVE' WHEN n > p THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment,
    CAST(CASE WHEN p > n THEN one_minus_c4 WHEN n > p THEN c4 ELSE 0.33 END AS DECIMAL(6,4)) AS score_neg,
    CAST(CASE WHEN p <> n THEN 0 ELSE 0.34 END AS DECIMAL(6,4)) AS score_neu,
    CAST(CASE WHEN p > n THEN c4 WHEN n > p THEN one_minus_c4 ELSE 0.33 END AS DECIMAL(6,4)) AS score_pos,
    CAST(CASE WHEN p <> n THEN c4 ELSE 0.5 END AS DECIMAL(6,4)) AS confidence
FROM r
