-- The reviews that a model can learn from.
SELECT review_id, text, label = 'pos' AS positive, (review_id % 5 + 5) % 5 AS fold,
  regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7f]', '', 'g')), '[a-z'']+') AS plain_words
FROM film_reviews
WHERE text IS NOT NULL AND label IN ('pos', 'neg')
