-- Word ids from 2 in order of first appearance (documents by doc_id, tokens in order).
WITH t AS (SELECT doc_id, regexp_split_to_array(lower(text), '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+') AS toks FROM labelled_headlines),
u AS (SELECT doc_id, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos FROM t),
w AS (SELECT * FROM u WHERE word <> ''),
f AS (SELECT word, arg_min(doc_id, doc_id * 100000 + pos) AS first_doc_id, min(doc_id * 100000 + pos) AS k FROM w GROUP BY word)
SELECT word, CAST(row_number() OVER (ORDER BY k) + 1 AS INTEGER) AS word_id, first_doc_id FROM f
