-- uses: messages.topics, texts.messages, scores
SELECT lon, lat, polarity, sentiment
FROM decoded JOIN scores USING (text)
WHERE topic = 'posts_geo' AND reject_reason IS NULL AND lon IS NOT NULL
