-- uses: scored_points
SELECT cell_x, cell_y, count(*) AS n, avg(hundredths) / 100 AS mean_polarity,
  count(*) FILTER (sentiment = 'very positive') AS n_very_positive,
  count(*) FILTER (sentiment = 'positive') AS n_positive,
  count(*) FILTER (sentiment = 'neutral') AS n_neutral,
  count(*) FILTER (sentiment = 'negative') AS n_negative,
  count(*) FILTER (sentiment = 'very negative') AS n_very_negative
FROM scored_points
GROUP BY cell_x, cell_y
