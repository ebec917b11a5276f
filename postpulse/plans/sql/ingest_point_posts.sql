-- uses: collected
SELECT 'posts_geo' AS topic, post_id, payload AS value FROM collected WHERE has_coordinates
