-- uses: texts.posts, scores
WITH judged AS (FROM cleaned JOIN scores USING (text)), compared AS (
  SELECT post_id, cut.polarity AS cut_polarity, cut.sentiment AS cut_sentiment,
    whole.polarity AS full_polarity, whole.sentiment AS full_sentiment,
    [len([t FOR t IN whole.token_list IF t = token]) - len([t FOR t IN cut.token_list IF t = token])
     FOR token IN list_distinct(cut.token_list || whole.token_list)] AS surplus
  FROM posts
  JOIN judged AS cut ON cut.text = posts.text
  JOIN judged AS whole ON whole.text = posts.full_text
)
SELECT * EXCLUDE (surplus),
  coalesce(list_sum([greatest(more, 0) FOR more IN surplus]), 0)::BIGINT AS tokens_lost,
  coalesce(list_sum([greatest(-more, 0) FOR more IN surplus]), 0)::BIGINT AS tokens_false
FROM compared
