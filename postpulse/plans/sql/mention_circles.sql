-- uses: edges
WITH RECURSIVE links AS (
  SELECT source, target FROM edges INTERSECT SELECT target, source FROM edges
), reached AS (
  SELECT source AS account, source FROM links
  UNION
  SELECT account, target FROM reached JOIN links USING (source)
)
SELECT account, min(source) AS circle, count(*) AS circle_size,
  (SELECT count(*) FROM links WHERE links.source = account) AS n_links
FROM reached
GROUP BY account
