-- uses: messages.topics
SELECT topic, msg_id, 'data:' || payload || chr(10) || chr(10) AS frame
FROM (
  SELECT topic, msg_id, payload FROM messages WHERE topic IN ('posts_all', 'posts_geo')
  UNION ALL
  SELECT 'sentiment', msg_id, msg_value FROM map_messages
)
WHERE payload IS NOT NULL
