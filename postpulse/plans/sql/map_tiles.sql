-- uses: markers
SELECT zoom,
  greatest(0, least(2 ^ zoom - 1, floor(2 ^ zoom * (lon + 180) / 360)))::BIGINT AS tile_x,
  greatest(0, least(2 ^ zoom - 1, floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)))::BIGINT
    AS tile_y,
  count(*) AS n, avg(exact_polarity) AS mean_polarity,
  count(*) FILTER (sentiment = 'very positive') AS n_very_positive,
  count(*) FILTER (sentiment = 'positive') AS n_positive,
  count(*) FILTER (sentiment = 'neutral') AS n_neutral,
  count(*) FILTER (sentiment = 'negative') AS n_negative,
  count(*) FILTER (sentiment = 'very negative') AS n_very_negative
FROM (SELECT *, unnest(range(11, 19)) AS zoom FROM markers)
GROUP BY zoom, tile_x, tile_y
