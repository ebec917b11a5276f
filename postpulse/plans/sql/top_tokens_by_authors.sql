-- uses: located, tokens
WITH last_window AS (
  SELECT DISTINCT post_id, received_at,
    time_bucket(INTERVAL 2 SECOND, max(ts) OVER ()) + INTERVAL 2 SECOND AS window_end
  FROM located
  WHERE in_city
  QUALIFY ts >= window_end - INTERVAL 24 HOUR
)
SELECT window_end, kind,
  row_number() OVER (PARTITION BY kind ORDER BY count(DISTINCT author) DESC, token) AS rank,
  token, count(DISTINCT author) AS n_authors, count(*) AS n
FROM tokens JOIN last_window USING (post_id, received_at)
GROUP BY window_end, kind, token
QUALIFY rank <= 10
