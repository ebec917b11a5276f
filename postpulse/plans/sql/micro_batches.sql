-- uses: texts.posts, cleaned
SELECT time_bucket(INTERVAL 2 SECOND, received_at) + INTERVAL 2 SECOND AS batch_end, count(*) AS n,
  coalesce(sum(len(token_list)), 0)::BIGINT AS n_tokens,
  array_to_string(list(post_id ORDER BY received_at, post_id)[1:10], ',') AS preview
FROM posts LEFT JOIN cleaned USING (text)
GROUP BY batch_end
