-- The posts of the all-posts topic by their own time.
-- uses: messages.topics, decoded
SELECT ts AS time, text FROM decoded WHERE topic = 'posts_all' AND reject_reason IS NULL
