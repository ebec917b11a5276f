-- uses: texts.posts, bayes_scores
SELECT post_id, p_positive, polarity, sentiment FROM posts LEFT JOIN bayes_scores USING (text)
