-- uses: messages.feed, decoded
WITH gaps AS (
  SELECT lag(msg_ts) OVER (ORDER BY msg_ts) AS pause_start, msg_ts AS pause_end
  FROM messages
  QUALIFY epoch_us(pause_end) - epoch_us(pause_start) >= 900000000
)
SELECT pause_start, pause_end,
  EXISTS (FROM decoded WHERE msg_ts = pause_start AND is_limit) AS after_limit,
  (SELECT count(*) FROM messages
   WHERE msg_ts >= pause_end AND msg_ts < pause_end + INTERVAL 2 SECOND) AS n_backlog
FROM gaps
