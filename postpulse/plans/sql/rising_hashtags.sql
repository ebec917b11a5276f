-- uses: tokens
WITH hours AS (
  SELECT date_trunc('hour', ts) AS hour_start, token, count(*) AS n
  FROM tokens WHERE kind = 'hashtag' GROUP BY ALL
), compared AS (
  SELECT now.hour_start, now.token, now.n, coalesce(sum(earlier.n), 0)::BIGINT AS n_before,
    24 * now.n / (n_before + 24) AS score
  FROM hours AS now
  LEFT JOIN hours AS earlier ON earlier.token = now.token
    AND earlier.hour_start < now.hour_start AND earlier.hour_start >= now.hour_start - INTERVAL 24 HOUR
  GROUP BY now.hour_start, now.token, now.n
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY score DESC, token) AS rank,
  token, n, n_before, score
FROM compared
WHERE score > 1
QUALIFY rank <= 10
