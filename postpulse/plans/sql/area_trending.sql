-- uses: area_posts, texts.posts, cleaned
SELECT area_id, utc_day,
  row_number() OVER (PARTITION BY area_id, utc_day ORDER BY count(*) DESC, token) AS rank,
  token, count(*) AS n
FROM (
  SELECT area_id, ts::DATE AS utc_day, unnest(token_list) AS token
  FROM area_posts JOIN cleaned USING (text)
)
WHERE token LIKE '#%'
GROUP BY area_id, utc_day, token
QUALIFY rank <= 10
