-- uses: tokens
WITH uses AS (
  SELECT token, ts, ts > lag(ts) OVER (PARTITION BY token ORDER BY ts) + INTERVAL 30 MINUTE AS starts
  FROM tokens WHERE kind = 'hashtag' AND received_at <= ts + INTERVAL 24 HOUR
)
SELECT token, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY token ORDER BY ts) AS wave FROM uses)
GROUP BY token, wave
