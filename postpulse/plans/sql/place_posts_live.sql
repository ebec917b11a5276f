-- uses: messages.topics, texts.messages, scores
SELECT msg_id, post_id, ts, screen_name,
  if(has_box, (xs[1] + xs[2] + xs[3] + xs[4]) / 4, NULL) AS lon,
  if(has_box, (ys[1] + ys[2] + ys[3] + ys[4]) / 4, NULL) AS lat,
  clean AS text, polarity, sentiment
FROM decoded JOIN cleaned USING (text) JOIN scores USING (text)
WHERE topic = 'posts_all' AND reject_reason IS NULL
