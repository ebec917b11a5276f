-- uses: located
WITH errors AS (
  SELECT coalesce(place.full_name, 'unknown') AS place_name,
    coalesce(place.place_type, 'unknown') AS place_type,
    lon BETWEEN x0 AND x1 AND lat BETWEEN y0 AND y1 AS inside,
    round(2 * 6371000 * asin(sqrt(greatest(0, least(1,
      sin(radians(lat - centre_lat) / 2) ^ 2
      + cos(radians(lat)) * cos(radians(centre_lat)) * sin(radians(lon - centre_lon) / 2) ^ 2
    )))))::BIGINT AS metres
  FROM located WHERE has_point AND has_box
)
SELECT place_name, place_type, count(*) AS n, count(*) FILTER (NOT inside) AS n_outside,
  list(metres ORDER BY metres)[(n + 1) // 2] AS median_m,
  list(metres ORDER BY metres)[(95 * n + 99) // 100] AS p95_m,
  max(metres) AS max_m
FROM errors
GROUP BY place_name, place_type
