-- The fields of each sentiment message.
-- uses: classes
WITH split AS (
  SELECT *,
    [trim(field, ' ') FOR field IN string_split(translate(msg_value, '()[]{}''', ''), ',')] AS fields,
    [try_cast(regexp_extract(field, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
     FOR field IN fields] AS numbers
  FROM map_messages
)
SELECT msg_id, msg_ts, numbers[1] AS lon, numbers[2] AS lat, numbers[3] AS polarity,
  fields[3] AS polarity_text, fields[4] AS sentiment,
  coalesce(
    abs(lon) <= 180 AND abs(lat) <= 90 AND abs(polarity) <= 1
    AND fields[4] IN (SELECT sentiment FROM classes), false
  ) AS is_marker
FROM split
