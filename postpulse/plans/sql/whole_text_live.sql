-- uses: collected, texts.whole, scores
WITH kept AS (
  SELECT *, doc ->> '$.extended.full_text' AS full_text FROM collected WHERE reject_reason IS NULL
)
SELECT msg_id AS line_id, post_id, ts, screen_name, kept.text, lon, lat, scores.text AS whole_text,
  full_text IS NOT NULL AS is_extended, polarity, sentiment
FROM kept JOIN scores ON scores.text = coalesce(full_text, kept.text)
