-- Each message with the fields of its post, and why it is rejected if it is.
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc
  FROM messages
), fields AS (
  SELECT *,
    try_cast(doc ->> '$.id' AS BIGINT) AS post_id,
    try_cast(regexp_extract(doc ->> '$.timestamp_ms', '^[0-9]{1,18}$') AS HUGEINT) AS millis,
    doc ->> '$.user.screen_name' AS screen_name,
    doc ->> '$.lang' AS lang,
    doc ->> '$.text' AS text,
    (doc ->> '$.limit') IS NOT NULL AS is_limit,
    (doc ->> '$.coordinates') IS NOT NULL AS has_coordinates,
    try_cast(doc -> '$.coordinates.coordinates' AS DOUBLE[]) AS pair,
    try_cast(doc -> '$.place.bounding_box.coordinates[0]' AS DOUBLE[][])[1:4] AS ring
  FROM parsed
)
SELECT *,
  CASE WHEN doc IS NULL THEN 'malformed'
       WHEN screen_name IS NULL OR text IS NULL THEN 'missing_field' END AS reject_reason,
  make_timestamp(least(millis * 1000, epoch_us(msg_ts))::BIGINT) AS ts,
  if(pair[2] IS NULL, NULL, pair[1]) AS lon,
  if(pair[1] IS NULL, NULL, pair[2]) AS lat,
  [corner[1] FOR corner IN ring] AS xs,
  [corner[2] FOR corner IN ring] AS ys,
  coalesce(list_count(xs) + list_count(ys) = 8, false) AS has_box
FROM fields
