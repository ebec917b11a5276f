-- The posts of the all-posts topic by arrival time.
-- uses: messages.topics, decoded
SELECT msg_ts AS time, text FROM decoded WHERE topic = 'posts_all' AND reject_reason IS NULL
