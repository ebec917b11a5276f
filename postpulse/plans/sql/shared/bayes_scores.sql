-- The probability, polarity and class of each text by the trained model.
-- uses: cleaned, bayes_model, classes
WITH evidence AS (
  SELECT text, sum(ln(p_pos) - ln(p_neg)) AS log_odds
  FROM (SELECT text, unnest(plain_words) AS word FROM cleaned) JOIN bayes_model USING (word)
  GROUP BY text
), judged AS (
  SELECT text, coalesce(log_odds, 0) + (
    SELECT ln((count(*) FILTER (positive) + 1) / (count(*) FILTER (NOT positive) + 1)) FROM training
  ) AS total
  FROM texts LEFT JOIN evidence USING (text)
), probable AS (
  SELECT text, if(total < ln(1e-300), 0, 1 / (1 + exp(least(-total, 700)))) AS p_positive,
    round(200 * p_positive - 100) AS hundredths
  FROM judged
)
SELECT text, p_positive, hundredths / 100 + 0 AS polarity, sentiment
FROM probable JOIN classes ON hundredths BETWEEN lowest AND highest
