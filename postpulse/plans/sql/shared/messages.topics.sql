-- The messages of the post topics as text.
SELECT msg_id, topic, try(decode(msg_value)) AS payload, msg_ts FROM topic_messages
