WITH spellings AS (
  SELECT spelling, count(*) AS uses
  FROM (
    SELECT unnest(regexp_extract_all(
      coalesce(full_text, text), '(?:^|[^\p{L}\p{Nd}_])#([\p{L}\p{Nd}_]+)', 1
    )) AS spelling
    FROM posts
  )
  GROUP BY spelling
)
SELECT lower(spelling) AS tag, sum(uses)::BIGINT AS n, count(*) AS n_spellings,
  first(spelling ORDER BY uses DESC, spelling) AS top_spelling
FROM spellings
GROUP BY tag
