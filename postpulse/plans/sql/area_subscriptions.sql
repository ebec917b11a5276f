-- uses: area_posts
SELECT area_id, post_id, if(has_point, 'point', 'box') AS matched_by FROM area_posts
