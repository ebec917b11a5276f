-- Ranks every token at every tick at which anything enters or leaves the window.
-- uses: tokens
WITH moves AS (
  SELECT kind, token, unnest([1, -1]) AS step,
    time_bucket(INTERVAL 2 SECOND, received_at) + to_seconds(unnest([2, 86402])) AS tick
  FROM tokens
), totals AS (
  SELECT kind, token, tick, (sum(sum(step)) OVER in_order)::BIGINT AS n, lead(tick) OVER in_order AS until
  FROM moves
  GROUP BY kind, token, tick
  WINDOW in_order AS (PARTITION BY token ORDER BY tick)
), ticks AS (
  SELECT DISTINCT kind, tick AS window_end FROM moves
  WHERE tick <= (SELECT max(received_at) + INTERVAL 2 SECOND FROM posts)
), boards AS (
  SELECT window_end, kind, min({'minus_n': -n, 'token': token}, 10) AS entries,
    array_to_string([entry.token FOR entry IN entries], ' ') AS labels,
    array_to_string([-entry.minus_n FOR entry IN entries], ' ') AS counts
  FROM ticks JOIN totals USING (kind)
  WHERE n > 0 AND tick <= window_end AND window_end < until
  GROUP BY window_end, kind
)
SELECT window_end, kind, labels, counts
FROM boards
QUALIFY labels IS DISTINCT FROM lag(labels) OVER (PARTITION BY kind ORDER BY window_end)
