-- The posts with a text and an exact point, with their score and map cell.
-- uses: located, texts.posts, scores
SELECT *,
  floor(lon::DECIMAL(22, 6) * 100)::BIGINT AS cell_x,
  floor(lat::DECIMAL(22, 6) * 100)::BIGINT AS cell_y
FROM located JOIN scores USING (text)
WHERE has_point
