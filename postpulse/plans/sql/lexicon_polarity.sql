-- uses: texts.posts, scores
SELECT post_id, polarity, sentiment FROM posts LEFT JOIN scores USING (text)
