-- uses: located, texts.posts, scores
WITH scored AS (
  SELECT date_trunc('hour', ts) AS hour_start, hundredths, sentiment
  FROM located JOIN scores USING (text) WHERE in_city
), hours AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM scored
)
SELECT hour_start, count(hundredths) AS n,
  count(*) FILTER (sentiment = 'very positive') AS n_very_positive,
  count(*) FILTER (sentiment = 'positive') AS n_positive,
  count(*) FILTER (sentiment = 'neutral') AS n_neutral,
  count(*) FILTER (sentiment = 'negative') AS n_negative,
  count(*) FILTER (sentiment = 'very negative') AS n_very_negative,
  avg(hundredths) / 100 AS mean_polarity,
  sum(sum(hundredths)) OVER last_24 / sum(n) OVER last_24 / 100 AS mean_24h
FROM hours LEFT JOIN scored USING (hour_start)
GROUP BY hour_start
WINDOW last_24 AS (ORDER BY hour_start ROWS 23 PRECEDING)
