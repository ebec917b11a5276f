-- Every token of the last 24-hour window of the timed texts, ranked within its kind.
WITH last_window AS (
  SELECT text, time_bucket(INTERVAL 2 SECOND, max(time) OVER ()) + INTERVAL 2 SECOND AS window_end
  FROM timed
  QUALIFY time >= window_end - INTERVAL 24 HOUR
), pieces AS (
  SELECT window_end, unnest(string_split(regexp_replace(text, '[^\x00-\x7f]', '', 'g'), ' ')) AS token
  FROM last_window
)
SELECT window_end, if(token LIKE '#%', 'hashtag', 'mention') AS kind, token, count(*) AS n,
  row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, token) AS rank
FROM pieces
WHERE token LIKE '#_%' OR token LIKE '@_%'
GROUP BY window_end, kind, token
