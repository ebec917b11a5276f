-- uses: messages.feed, decoded
SELECT msg_id AS line_id, 'archive' AS destination, reject_reason, ts::DATE AS utc_day,
  post_id, ts, screen_name, text
FROM decoded WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT msg_id AS line_id, 'quarantine' AS destination, reject_reason, msg_ts::DATE AS utc_day
FROM decoded WHERE reject_reason IS NOT NULL
