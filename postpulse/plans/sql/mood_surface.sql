-- uses: markers
WITH columns_near AS (
  SELECT *, round(lon * 1000)::BIGINT + unnest(range(-5, 6)) AS node_x
  FROM markers WHERE lon BETWEEN -0.2287 AND -0.0294 AND lat BETWEEN 51.4110 AND 51.5755
), nodes_near AS (
  SELECT *, round(lat * 1000)::BIGINT + unnest(range(-4, 5)) AS node_y FROM columns_near
)
SELECT node_x, node_y, count(*) AS n, avg(exact_polarity) AS mean_polarity
FROM nodes_near
WHERE 2 * 6371000 * asin(sqrt(
  sin(radians(node_y / 1000 - lat) / 2) ^ 2
  + cos(radians(lat)) * cos(radians(node_y / 1000)) * sin(radians(node_x / 1000 - lon) / 2) ^ 2
)) <= 200
GROUP BY node_x, node_y
