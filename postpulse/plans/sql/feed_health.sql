-- uses: messages.feed, decoded
WITH classed AS (
  SELECT *, CASE
    WHEN regexp_full_match(payload, '[ \t\r\n]*') THEN 'blank'
    WHEN reject_reason = 'malformed' THEN 'malformed'
    WHEN reject_reason IS NULL THEN 'post'
    WHEN is_limit THEN 'limit'
    ELSE 'other' END AS line_class
  FROM decoded
)
SELECT date_trunc('hour', msg_ts) AS hour_start, count(*) AS n_lines,
  count(*) FILTER (line_class = 'blank') AS n_blank,
  count(*) FILTER (line_class = 'malformed') AS n_malformed,
  count(*) FILTER (line_class = 'post') AS n_posts,
  count(*) FILTER (line_class = 'limit') AS n_limit,
  count(*) FILTER (line_class = 'other') AS n_other,
  count(DISTINCT post_id) FILTER (line_class = 'post') AS n_distinct_posts,
  sum(strlen(payload))::BIGINT AS n_bytes
FROM classed
GROUP BY ALL
