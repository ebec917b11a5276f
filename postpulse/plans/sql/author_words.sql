-- uses: words
SELECT post_id, screen_name, pos, word FROM words
