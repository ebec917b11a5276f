-- Both 24-hour boards at each full hour.
-- uses: tokens
WITH windows AS (
  SELECT kind, token, date_trunc('hour', ts) + to_hours(unnest(range(1, 25))) AS window_end FROM tokens
)
SELECT window_end, kind,
  row_number() OVER (PARTITION BY window_end, kind ORDER BY count(*) DESC, token) AS rank,
  token, count(*) AS n
FROM windows
WHERE window_end <= (SELECT max(ts) + INTERVAL 1 HOUR FROM posts)
GROUP BY window_end, kind, token
QUALIFY rank <= 10
