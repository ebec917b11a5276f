-- uses: texts.posts, scores, bayes_scores
WITH judged AS (
  SELECT scorer, polarity, sentiment,
    regexp_matches(text, ':\)|😀')::INT - regexp_matches(text, ':\(|😞')::INT AS lean
  FROM posts JOIN (
    SELECT 'lexicon' AS scorer, text, polarity, sentiment FROM scores
    UNION ALL
    SELECT 'bayes', text, polarity, sentiment FROM bayes_scores
  ) USING (text)
  WHERE lang = 'en'
), pairs AS (
  SELECT scorer, avg(sign(happy.polarity - sad.polarity) + 1) / 2 AS auc
  FROM judged AS happy JOIN judged AS sad USING (scorer)
  WHERE happy.lean > 0 AND sad.lean < 0
  GROUP BY scorer
)
SELECT scorer, sentiment, count(*) AS n, count(*) FILTER (lean > 0) AS n_happy,
  count(*) FILTER (lean < 0) AS n_sad, n_happy / nullif(n_happy + n_sad, 0) AS happy_share, auc
FROM judged LEFT JOIN pairs USING (scorer)
GROUP BY scorer, sentiment, auc
