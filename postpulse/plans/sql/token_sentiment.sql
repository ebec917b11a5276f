-- uses: texts.posts, scores
SELECT if(token LIKE '#%', 'hashtag', 'mention') AS kind, token, count(*) AS n,
  avg(hundredths) / 100 AS mean_polarity,
  count(*) FILTER (hundredths > 10) / n AS positive_share,
  count(*) FILTER (hundredths < -10) / n AS negative_share
FROM (
  SELECT hundredths, unnest(list_distinct(token_list)) AS token
  FROM posts JOIN cleaned USING (text) JOIN scores USING (text)
  WHERE lang = 'en'
)
GROUP BY token
