-- uses: scored_points
SELECT window_end, lon, lat, polarity, sentiment
FROM scored_points JOIN (
  SELECT time_bucket(INTERVAL 2 SECOND, max(received_at)) + INTERVAL 2 SECOND AS window_end FROM posts
) ON received_at >= window_end - INTERVAL 1 HOUR
