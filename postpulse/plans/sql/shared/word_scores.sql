-- Each use of a polar word in each text, with its score in parts of 20,000.
-- uses: cleaned
WITH placed AS (
  SELECT text, generate_subscripts(plain_words, 1) AS pos, unnest(plain_words) AS word FROM cleaned
), in_context AS (
  SELECT text, word, role, weight,
    lag(if(role = 'intensifier', weight, NULL)) OVER earlier AS strength,
    lag(role) OVER earlier AS role_1,
    lag(role, 2) OVER earlier AS role_2
  FROM placed LEFT JOIN lexicon USING (word)
  WINDOW earlier AS (PARTITION BY text ORDER BY pos)
)
SELECT text, word,
  if(strength IS NULL, role_1, role_2) IS NOT DISTINCT FROM 'negator' AS negated,
  greatest(-10000, least(10000, weight::BIGINT * coalesce(strength, 100))) * if(negated, -1, 2) AS units
FROM in_context
WHERE role = 'polar' AND weight IS NOT NULL
