-- Learned scores pointing at no lexicon score.
SELECT id, sentiment_id FROM learned_scores l
WHERE sentiment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM headline_scores h WHERE h.id = l.sentiment_id)
