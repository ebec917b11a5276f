-- uses: hourly_boards
SELECT board.*, earlier.rank AS previous_rank
FROM hourly_boards AS board
LEFT JOIN hourly_boards AS earlier
  ON earlier.token = board.token AND earlier.window_end = board.window_end - INTERVAL 1 HOUR
