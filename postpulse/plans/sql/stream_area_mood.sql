-- uses: markers
SELECT window_end, cell_x, cell_y, count(*) AS n, avg(exact_polarity) AS mean_polarity,
  count(*) FILTER (sentiment LIKE '%positive') AS n_positive,
  count(*) FILTER (sentiment LIKE '%negative') AS n_negative
FROM (
  SELECT *, time_bucket(INTERVAL 10 MINUTE, msg_ts) + to_minutes(unnest(range(10, 70, 10))) AS window_end
  FROM markers
)
GROUP BY window_end, cell_x, cell_y
