-- uses: edges
WITH RECURSIVE nearest (account, hops, influencer) USING KEY (account) AS (
  (SELECT target, 0::BIGINT, target FROM edges GROUP BY target ORDER BY sum(n) DESC, target LIMIT 10)
  UNION ALL
  SELECT source, min(hops) + 1, min(influencer)
  FROM nearest JOIN edges ON target = account
  WHERE source NOT IN (SELECT account FROM recurring.nearest)
  GROUP BY source
)
SELECT account, hops, influencer
FROM (SELECT source AS account FROM edges UNION SELECT target FROM edges)
LEFT JOIN nearest USING (account)
