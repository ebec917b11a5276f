-- uses: timed.posts, last_ranking
SELECT window_end, kind, token, n, rank FROM last_ranking
