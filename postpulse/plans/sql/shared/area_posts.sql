-- Each post with each area that it matches.
-- uses: located
SELECT area_id, area_name, located.*
FROM located JOIN areas
  ON coalesce(lon, x0) <= east AND coalesce(lon, x1) >= west
 AND coalesce(lat, y0) <= north AND coalesce(lat, y1) >= south
WHERE west <= east AND south <= north
  AND (coalesce(len(languages), 0) = 0 OR list_contains(languages, lang))
