-- uses: located, texts.posts, scores
WITH spans AS (
  SELECT has_point, polarity, [
    floor(side::DECIMAL(22, 6) * 100)::BIGINT
    FOR side IN if(has_point, [lon, lon, lat, lat], [x0, x1, y0, y1])
  ] AS sides, 1 / ((sides[2] - sides[1] + 1) * (sides[4] - sides[3] + 1)) AS share
  FROM located JOIN scores USING (text)
  WHERE lang = 'en'
)
SELECT cell_x, cell_y, count(*) FILTER (has_point) AS n_exact, sum(share) AS weight,
  if(abs(sum(share * polarity) / weight) <= 1e-12, 0, sum(share * polarity) / weight) AS mean_polarity
FROM spans
JOIN generate_series(-23, -3) AS xs (cell_x) ON cell_x BETWEEN sides[1] AND sides[2]
JOIN generate_series(5141, 5157) AS ys (cell_y) ON cell_y BETWEEN sides[3] AND sides[4]
GROUP BY cell_x, cell_y
