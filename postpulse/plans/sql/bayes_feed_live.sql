-- uses: messages.topics, texts.messages, bayes_scores, scores
SELECT msg_id, lon, lat, bayes_scores.polarity, bayes_scores.sentiment,
  scores.sentiment AS lexicon_sentiment
FROM decoded JOIN bayes_scores USING (text) JOIN scores USING (text)
WHERE topic = 'posts_geo' AND reject_reason IS NULL AND lon IS NOT NULL
