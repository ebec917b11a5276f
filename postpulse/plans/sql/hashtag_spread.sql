-- uses: tokens, mentions
WITH RECURSIVE first_uses AS (
  SELECT token, author AS account, min(ts) AS first_ts
  FROM tokens WHERE kind = 'hashtag' AND author IS NOT NULL GROUP BY ALL
), shown AS (
  SELECT token, source, target, mentions.ts FROM mentions JOIN tokens USING (post_id, received_at)
), adoptions AS (
  SELECT first_uses.*, first(source ORDER BY ts DESC, source) AS parent
  FROM first_uses LEFT JOIN shown ON shown.token = first_uses.token AND target = account AND ts < first_ts
  GROUP BY ALL
), chains AS (
  SELECT *, account AS origin, 0::BIGINT AS depth FROM adoptions WHERE parent IS NULL
  UNION ALL
  SELECT adoptions.*, origin, depth + 1
  FROM chains JOIN adoptions ON adoptions.token = chains.token AND adoptions.parent = chains.account
)
SELECT * FROM chains
