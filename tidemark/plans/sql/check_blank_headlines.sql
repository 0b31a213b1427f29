-- Labelled headlines empty after trimming ASCII spaces.
SELECT doc_id, label FROM labelled_headlines WHERE trim(text, ' ') = ''
