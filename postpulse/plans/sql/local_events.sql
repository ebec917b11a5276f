-- uses: scored_points, cleaned
WITH RECURSIVE present AS (
  SELECT [epoch_us(ts) // 3600000000, cell_x, cell_y] AS slot, hundredths, token_list,
    translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS author
  FROM scored_points JOIN cleaned USING (text)
  WHERE screen_name IS NOT NULL
), busy AS (
  SELECT slot FROM (SELECT slot, count(DISTINCT author) AS crowd FROM present GROUP BY slot)
  QUALIFY crowd >= 5 AND crowd * sum(crowd) OVER ()
    >= 3 * sum(crowd) OVER (PARTITION BY slot[2:3]) * sum(crowd) OVER (PARTITION BY slot[1])
), touching AS (
  SELECT a.slot AS here, b.slot AS there FROM busy AS a JOIN busy AS b
    ON abs(a.slot[1] - b.slot[1]) <= 1 AND abs(a.slot[2] - b.slot[2]) <= 1
    AND abs(a.slot[3] - b.slot[3]) <= 1
), reached AS (
  SELECT slot, slot AS here FROM busy
  UNION
  SELECT slot, there FROM reached JOIN touching USING (here)
), attending AS (
  SELECT * FROM present JOIN (SELECT slot, min(here) AS event FROM reached GROUP BY slot) USING (slot)
), subjects AS (
  SELECT event, token FROM (SELECT event, author, unnest(token_list) AS token FROM attending)
  WHERE token LIKE '#%'
  GROUP BY event, token
  QUALIFY row_number() OVER (PARTITION BY event ORDER BY count(DISTINCT author) DESC, token) = 1
)
SELECT make_timestamp(event[1] * 3600000000) AS first_hour_start, event[2] AS cell_x,
  event[3] AS cell_y, make_timestamp(max(slot[1]) * 3600000000) AS last_hour_start,
  count(DISTINCT slot) AS n_slots, count(*) AS n, count(DISTINCT author) AS n_authors,
  avg(hundredths) / 100 AS mean_polarity, token AS top_hashtag
FROM attending LEFT JOIN subjects USING (event)
GROUP BY event, token
