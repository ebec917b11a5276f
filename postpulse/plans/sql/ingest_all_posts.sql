-- uses: collected
SELECT 'posts_all' AS topic, post_id, payload AS value FROM collected
