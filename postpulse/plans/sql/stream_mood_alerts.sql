-- uses: markers
WITH decisive AS (
  SELECT *, sum(exact_polarity) OVER latest AS total, if(total < 0, 'raised', 'cleared') AS event
  FROM markers
  WINDOW latest AS (PARTITION BY cell_x, cell_y ORDER BY msg_ts, msg_id ROWS 4 PRECEDING)
  QUALIFY count(*) OVER latest = 5 AND abs(total) > 0.5
)
SELECT msg_id, msg_ts, cell_x, cell_y, event, total / 5 AS mean_polarity
FROM decisive
QUALIFY event <> lag(event, 1, 'cleared') OVER (PARTITION BY cell_x, cell_y ORDER BY msg_ts, msg_id)
