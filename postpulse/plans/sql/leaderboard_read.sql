-- The boards of the last window. A store that saw earlier windows keeps their board in place of
-- an empty one.
-- uses: timed.arrival, last_ranking
WITH boards AS (
  SELECT kind, list(token ORDER BY rank) AS labels, list(n ORDER BY rank) AS counts
  FROM last_ranking WHERE rank <= 10 GROUP BY kind
)
SELECT kind,
  to_json({'Label': coalesce(labels, []), 'Count': coalesce(counts, [])})::VARCHAR AS payload
FROM (SELECT unnest(['hashtag', 'mention']) AS kind) LEFT JOIN boards USING (kind)
