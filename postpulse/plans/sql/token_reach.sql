-- uses: tokens
WITH busiest AS (
  SELECT token, author AS top_author, count(*) AS uses
  FROM tokens WHERE author IS NOT NULL
  GROUP BY token, author
  QUALIFY row_number() OVER (PARTITION BY token ORDER BY uses DESC, author) = 1
)
SELECT kind, token, count(*) AS n, count(DISTINCT post_id) AS n_posts,
  count(DISTINCT author) AS n_authors, top_author, uses / n AS top_share
FROM tokens LEFT JOIN busiest USING (token)
GROUP BY kind, token, top_author, uses
