-- uses: texts.posts, cleaned, classes
WITH counted AS (
  SELECT post_id,
    len(string_split(clean, ':)')) - 1 AS smiles,
    len(string_split(clean, ':(')) - 1 AS frowns,
    smiles + frowns + len(string_split(clean, ',')) AS divisor,
    sign(smiles - frowns) * ((200 * abs(smiles - frowns) + divisor) // (2 * divisor)) AS hundredths
  FROM posts LEFT JOIN cleaned USING (text)
)
SELECT post_id, (smiles - frowns) / divisor AS raw_score, hundredths / 100 AS polarity, sentiment
FROM counted LEFT JOIN classes ON hundredths BETWEEN lowest AND highest
