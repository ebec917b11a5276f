-- uses: training, texts.reviews, scores
WITH others AS (
  SELECT training.*, held_out FROM training JOIN range(5) AS folds (held_out) ON held_out <> fold
), models AS (
  SELECT held_out AS fold, word,
    count(*) FILTER (positive) + 1 AS pos, count(*) FILTER (NOT positive) + 1 AS neg,
    ln(pos / sum(pos) OVER model) - ln(neg / sum(neg) OVER model) AS log_odds
  FROM (SELECT held_out, positive, unnest(plain_words) AS word FROM others)
  GROUP BY held_out, word
  WINDOW model AS (PARTITION BY held_out)
), priors AS (
  SELECT held_out AS fold,
    ln((count(*) FILTER (positive) + 1) / (count(*) FILTER (NOT positive) + 1)) AS prior
  FROM others GROUP BY held_out
), evidence AS (
  SELECT review_id, sum(log_odds) AS log_odds
  FROM (SELECT review_id, fold, unnest(plain_words) AS word FROM training) JOIN models USING (fold, word)
  GROUP BY review_id
), judged AS (
  SELECT 'bayes' AS scorer, fold, positive, coalesce(prior, 0) + coalesce(log_odds, 0) > 0 AS predicted
  FROM training LEFT JOIN priors USING (fold) LEFT JOIN evidence USING (review_id)
  UNION ALL
  SELECT 'lexicon', fold, positive, hundredths > 0 FROM training JOIN scores USING (text)
)
SELECT scorer, fold,
  count(*) FILTER (predicted AND positive) AS true_pos,
  count(*) FILTER (predicted AND NOT positive) AS false_pos,
  count(*) FILTER (NOT predicted AND NOT positive) AS true_neg,
  count(*) FILTER (NOT predicted AND positive) AS false_neg,
  (true_pos + true_neg) / count(*) AS accuracy
FROM judged
GROUP BY scorer, fold
