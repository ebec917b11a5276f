-- uses: messages.topics, decoded
WITH sides AS (
  SELECT topic, post_id, msg_id, epoch_us(msg_ts) AS micros
  FROM decoded WHERE reject_reason IS NULL AND post_id IS NOT NULL AND lon IS NOT NULL
)
SELECT coalesce(a.post_id, g.post_id) AS post_id, a.msg_id AS all_msg_id, g.msg_id AS geo_msg_id,
  CASE WHEN g.msg_id IS NULL THEN 'all_only' WHEN a.msg_id IS NULL THEN 'geo_only' ELSE 'both' END AS status,
  g.micros - a.micros AS lag_us
FROM (FROM sides WHERE topic = 'posts_all') AS a
FULL JOIN (FROM sides WHERE topic = 'posts_geo') AS g
  ON a.post_id = g.post_id AND abs(g.micros - a.micros) <= 600000000
