-- uses: scored_points
SELECT post_id,
  printf('([%s, %s], (%s, ''%s''))', shown[1], shown[2], shown[3], sentiment) AS tuple_text,
  printf(
    '{"lon":%s,"lat":%s,"polarity":%s,"sentiment":"%s"}', shown[1], shown[2], shown[3], sentiment
  ) AS json_text
FROM (
  SELECT *,
    [regexp_replace(x::DECIMAL(38, 6)::VARCHAR, '0{1,5}$', '') FOR x IN [lon, lat, polarity]] AS shown
  FROM scored_points
)
