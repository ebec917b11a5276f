-- The sentiment messages that can be drawn, with their map cell.
-- uses: feed_fields
SELECT *, try_cast(polarity_text AS DECIMAL(28, 18)) AS exact_polarity,
  floor(try_cast(lon AS DECIMAL(22, 6)) * 100)::BIGINT AS cell_x,
  floor(try_cast(lat AS DECIMAL(22, 6)) * 100)::BIGINT AS cell_y
FROM feed_fields
WHERE is_marker
