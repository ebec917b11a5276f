-- The polarity and class of each text by the word list.
-- uses: word_scores, classes
SELECT text, hundredths, hundredths / 100 AS polarity, sentiment
FROM (
  SELECT text, coalesce(
    sign(sum(units)) * ((abs(sum(units)) + 100 * count(*)) // (200 * count(*))), 0
  )::BIGINT AS hundredths
  FROM texts LEFT JOIN word_scores USING (text)
  GROUP BY text
) JOIN classes ON hundredths BETWEEN lowest AND highest
