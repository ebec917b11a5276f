-- uses: messages.topics, decoded
SELECT msg_id, topic, reject_reason, post_id, ts, screen_name, lang, text, lon, lat
FROM decoded WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT msg_id, topic, reject_reason FROM decoded WHERE reject_reason IS NOT NULL
