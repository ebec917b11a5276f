-- uses: located
SELECT post_id, centre_lon, centre_lat,
  coalesce(lon, centre_lon) AS lon, coalesce(lat, centre_lat) AS lat,
  CASE WHEN has_point THEN 'point' WHEN has_box THEN 'place' ELSE 'none' END AS located_by
FROM located
