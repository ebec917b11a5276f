-- uses: timed.arrival, last_ranking
SELECT window_end, rank, token, n FROM last_ranking WHERE kind = 'mention' AND rank <= 10
