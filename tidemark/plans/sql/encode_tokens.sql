-- First 20 token ids of each labelled headline (unknown 1), right-padded with 0.
WITH t AS (SELECT doc_id, label, regexp_split_to_array(lower(text), '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+') AS toks FROM labelled_headlines),
u AS (SELECT doc_id, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos FROM t),
w AS (SELECT doc_id, word, row_number() OVER (PARTITION BY doc_id ORDER BY pos) AS k FROM u WHERE word <> ''),
f AS (SELECT word, min(doc_id * 100000 + k) AS first_k FROM w GROUP BY word),
v AS (SELECT word, row_number() OVER (ORDER BY first_k) + 1 AS word_id FROM f),
ids AS (
    SELECT w.doc_id, list(coalesce(v.word_id, 1) ORDER BY w.k) AS l
    FROM w LEFT JOIN v ON v.word = w.word WHERE w.k <= 20 GROUP BY w.doc_id
)
SELECT t.doc_id, CAST(list_resize(coalesce(ids.l, []), 20, 0) AS INTEGER[]) AS token_ids, t.label
FROM t LEFT JOIN ids ON ids.doc_id = t.doc_id
