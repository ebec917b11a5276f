WITH met AS (
  SELECT post_id, ts, received_at, INTERVAL 2 SECOND + time_bucket(
    INTERVAL 2 SECOND,
    max(least(ts, received_at)) OVER (
      ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
  ) AS window_end
  FROM posts
)
SELECT *, if(least(ts, received_at) < window_end - INTERVAL 24 HOUR, 'expired', 'late') AS status
FROM met
WHERE least(ts, received_at) < window_end - INTERVAL 2 SECOND
