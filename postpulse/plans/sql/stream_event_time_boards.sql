-- uses: timed.event, last_ranking
SELECT window_end, kind, rank, token, n FROM last_ranking WHERE rank <= 10
