WITH RECURSIVE passed AS (
  SELECT post_id, min(received_at) AS received_at FROM posts GROUP BY post_id
  UNION ALL
  SELECT post_id, min(posts.received_at)
  FROM passed JOIN posts USING (post_id)
  WHERE posts.received_at >= passed.received_at + INTERVAL 24 HOUR
  GROUP BY post_id
)
SELECT DISTINCT post_id, received_at, ts, screen_name, text
FROM posts JOIN passed USING (post_id, received_at)
