-- Labelled headlines with empty text as NULL.
SELECT doc_id, CASE WHEN text = '' THEN NULL ELSE text END AS text, label FROM labelled_headlines
