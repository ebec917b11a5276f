-- The lines of the feed as messages.
SELECT line_id AS msg_id, 'feed' AS topic, payload, received_at AS msg_ts FROM feed_lines
