-- uses: valid_pushes
WITH hours AS (
  SELECT unnest(generate_series(
    date_trunc('hour', min(received_at)), max(received_at) + INTERVAL 1 HOUR, INTERVAL 1 HOUR
  )) AS polled_at
  FROM board_pushes
), polls AS (
  SELECT polled_at, unnest(['hashtag', 'mention']) AS kind FROM hours
)
SELECT polled_at, polls.kind, push_id,
  to_json({'Label': coalesce(label_list, []), 'Count': coalesce(count_list, [])})::VARCHAR AS payload
FROM polls LEFT JOIN valid_pushes ON valid_pushes.kind = polls.kind AND received_at < polled_at
QUALIFY row_number() OVER (
  PARTITION BY polled_at, polls.kind ORDER BY received_at DESC, push_id DESC
) = 1
