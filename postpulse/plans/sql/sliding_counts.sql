-- uses: tokens
WITH moves AS (
  SELECT kind, token, unnest([1, -1]) AS step,
    time_bucket(INTERVAL 2 SECOND, ts) + to_seconds(unnest([2, 86402])) AS window_end
  FROM tokens
)
SELECT window_end, kind, token,
  (sum(sum(step)) OVER (PARTITION BY token ORDER BY window_end))::BIGINT AS n
FROM moves
WHERE window_end <= (SELECT max(ts) + INTERVAL 2 SECOND FROM posts)
GROUP BY window_end, kind, token
HAVING sum(step) <> 0
