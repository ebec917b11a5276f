-- uses: messages.topics, texts.messages, scores
SELECT msg_id, post_id, ts, screen_name, lon, lat, clean AS text, polarity, sentiment
FROM decoded JOIN cleaned USING (text) JOIN scores USING (text)
WHERE topic = 'posts_geo' AND reject_reason IS NULL AND lon IS NOT NULL
