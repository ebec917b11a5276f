-- The posts that the collector publishes, by arrival time.
-- uses: collected
SELECT msg_ts AS time, text FROM collected WHERE reject_reason IS NULL
