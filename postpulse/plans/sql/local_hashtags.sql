-- uses: located, tokens
WITH counts AS (
  SELECT floor(lon::DECIMAL(22, 6) * 100)::BIGINT AS cell_x,
    floor(lat::DECIMAL(22, 6) * 100)::BIGINT AS cell_y,
    token, count(DISTINCT author) AS n_authors
  FROM tokens JOIN located USING (post_id, received_at)
  WHERE has_point AND kind = 'hashtag' AND author IS NOT NULL
  GROUP BY ALL
), compared AS (
  SELECT *, (sum(n_authors) OVER (PARTITION BY cell_x, cell_y))::DOUBLE
    * sum(n_authors) OVER (PARTITION BY token) / sum(n_authors) OVER () AS expected
  FROM counts
)
SELECT cell_x, cell_y, row_number() OVER (
    PARTITION BY cell_x, cell_y ORDER BY (n_authors - expected) / sqrt(expected) DESC, token
  ) AS rank, token, n_authors, expected
FROM compared
WHERE n_authors >= 2 AND n_authors > expected
QUALIFY rank <= 3
