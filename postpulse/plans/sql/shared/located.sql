-- Every post with its exact point, the sides and centre of its place, and whether the city fence
-- and language filter keep it.
WITH corners AS (
  SELECT *,
    coordinates.coordinates[1] IS NOT NULL AND coordinates.coordinates[2] IS NOT NULL AS has_point,
    [corner[1] FOR corner IN place.bounding_box.coordinates[1][1:4]] AS xs,
    [corner[2] FOR corner IN place.bounding_box.coordinates[1][1:4]] AS ys,
    coalesce(list_count(xs) + list_count(ys) = 8, false) AS has_box
  FROM posts
)
SELECT *,
  if(has_point, coordinates.coordinates[1], NULL) AS lon,
  if(has_point, coordinates.coordinates[2], NULL) AS lat,
  if(has_box, list_min(xs), NULL) AS x0,
  if(has_box, list_max(xs), NULL) AS x1,
  if(has_box, list_min(ys), NULL) AS y0,
  if(has_box, list_max(ys), NULL) AS y1,
  if(has_box, (xs[1] + xs[2] + xs[3] + xs[4]) / 4, NULL) AS centre_lon,
  if(has_box, (ys[1] + ys[2] + ys[3] + ys[4]) / 4, NULL) AS centre_lat,
  lang = 'en' AND if(
    has_point,
    lon BETWEEN -0.2287 AND -0.0294 AND lat BETWEEN 51.4110 AND 51.5755,
    x0 <= -0.0294 AND x1 >= -0.2287 AND y0 <= 51.5755 AND y1 >= 51.4110
  ) AS in_city
FROM corners
