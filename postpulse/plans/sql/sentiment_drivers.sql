-- uses: texts.posts, word_scores
WITH totals AS (
  SELECT ts::DATE AS utc_day, word, count(*) AS n, count(*) FILTER (negated) AS n_negated,
    sum(units) AS total, if(total > 0, 'up', 'down') AS direction
  FROM posts JOIN word_scores USING (text)
  WHERE lang = 'en'
  GROUP BY utc_day, word
  HAVING total <> 0
)
SELECT utc_day, direction,
  row_number() OVER (PARTITION BY utc_day, direction ORDER BY abs(total) DESC, word) AS rank,
  word, n, n_negated, total / 20000 AS total_score
FROM totals
QUALIFY rank <= 10
