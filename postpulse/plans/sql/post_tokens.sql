-- uses: tokens
SELECT post_id, screen_name, pos, kind, token FROM tokens
