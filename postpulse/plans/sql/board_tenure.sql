-- uses: hourly_boards
SELECT kind, token, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS n_hours,
  min(rank) AS best_rank, max(n) AS peak_n, last_end > (SELECT max(ts) FROM posts) AS ongoing
FROM (
  SELECT *, window_end - to_hours(row_number() OVER (PARTITION BY token ORDER BY window_end)) AS spell
  FROM hourly_boards
)
GROUP BY kind, token, spell
