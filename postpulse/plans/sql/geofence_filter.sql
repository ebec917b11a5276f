-- uses: located
SELECT post_id, screen_name, lon, lat, if(has_point, 'point', 'box') AS matched_by
FROM located WHERE in_city
