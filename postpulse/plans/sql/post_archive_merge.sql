SELECT post_id, ts::DATE AS utc_day, ts, screen_name, lang, text, received_at AS first_received,
  max(received_at) OVER (PARTITION BY post_id) AS last_received,
  count(*) OVER (PARTITION BY post_id) AS deliveries
FROM posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
