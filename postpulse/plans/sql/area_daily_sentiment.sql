-- uses: area_posts, texts.posts, scores
WITH days AS (
  SELECT area_id, ts::DATE AS utc_day, area_name, count(*) AS n,
    sum(hundredths) / (100 * n) AS mean_polarity
  FROM area_posts JOIN scores USING (text)
  WHERE has_point
  GROUP BY area_id, utc_day, area_name
)
SELECT today.*, yesterday.mean_polarity AS previous_mean,
  row_number() OVER (PARTITION BY today.utc_day ORDER BY today.mean_polarity DESC, today.area_id) AS rank
FROM days AS today
LEFT JOIN days AS yesterday ON yesterday.area_id = today.area_id AND yesterday.utc_day = today.utc_day - 1
