-- uses: timed.city, last_ranking
SELECT window_end, rank, token, n FROM last_ranking WHERE kind = 'hashtag' AND rank <= 10
