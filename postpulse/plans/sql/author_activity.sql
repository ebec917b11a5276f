-- uses: texts.posts, scores
WITH authored AS (
  SELECT *,
    translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS author,
    count(*) OVER (
      PARTITION BY author ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 86399999999 FOLLOWING
    ) AS next_24h
  FROM posts LEFT JOIN cleaned USING (text) LEFT JOIN scores USING (text)
  WHERE screen_name IS NOT NULL
)
SELECT author, count(*) AS n, count(DISTINCT post_id) AS n_posts, min(ts) AS first_ts, max(ts) AS last_ts,
  coalesce(sum(len([t FOR t IN token_list IF t LIKE '#%'])), 0)::BIGINT AS n_hashtags,
  coalesce(sum(len([t FOR t IN token_list IF t LIKE '@%'])), 0)::BIGINT AS n_mentions,
  max(next_24h) AS peak_24h, avg(hundredths) / 100 AS mean_polarity
FROM authored
GROUP BY author
