-- Multinomial Naive Bayes with add-one smoothing.
-- uses: training
SELECT word, count(*) FILTER (positive) AS n_pos, count(*) FILTER (NOT positive) AS n_neg,
  (n_pos + 1) / (sum(n_pos) OVER () + count(*) OVER ()) AS p_pos,
  (n_neg + 1) / (sum(n_neg) OVER () + count(*) OVER ()) AS p_neg
FROM (SELECT positive, unnest(plain_words) AS word FROM training)
GROUP BY word
