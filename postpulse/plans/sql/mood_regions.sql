-- uses: scored_points
WITH RECURSIVE cells AS (
  SELECT cell_x, cell_y, [cell_x, cell_y] AS cell, count(*) AS n, sum(hundredths) AS total,
    CASE WHEN total > 10 * n THEN 'positive' WHEN total < -10 * n THEN 'negative' ELSE 'neutral' END AS mood
  FROM scored_points GROUP BY cell_x, cell_y
), sides AS (
  SELECT a.cell AS here, b.cell AS there
  FROM cells AS a JOIN cells AS b
    ON a.mood = b.mood AND abs(a.cell_x - b.cell_x) + abs(a.cell_y - b.cell_y) = 1
), reached AS (
  SELECT cell, cell AS here FROM cells
  UNION
  SELECT cell, there FROM reached JOIN sides USING (here)
)
SELECT cell_x, cell_y, mood, region[1] AS region_x, region[2] AS region_y,
  count(*) OVER whole AS region_cells, (sum(n) OVER whole)::BIGINT AS region_posts,
  sum(total) OVER whole / sum(n) OVER whole / 100 AS region_polarity
FROM cells JOIN (SELECT cell, min(here) AS region FROM reached GROUP BY cell) USING (cell)
WINDOW whole AS (PARTITION BY region)
