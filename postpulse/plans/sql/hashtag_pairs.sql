-- uses: texts.posts, cleaned
WITH members AS (
  SELECT delivery, unnest(list_distinct([t FOR t IN token_list IF t LIKE '#%'])) AS token
  FROM (SELECT row_number() OVER (ORDER BY text) AS delivery, text FROM posts) JOIN cleaned USING (text)
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY token) AS support FROM members
)
SELECT a.token AS token_a, b.token AS token_b, count(*) AS n, a.support AS n_a, b.support AS n_b,
  n * (SELECT count(DISTINCT delivery) FROM members) / (n_a * n_b) AS lift
FROM counted AS a JOIN counted AS b ON a.delivery = b.delivery AND a.token < b.token
GROUP BY token_a, token_b, n_a, n_b
HAVING n >= 2
