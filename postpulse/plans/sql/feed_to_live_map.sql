-- uses: collected, texts.messages, scores
WITH drawn AS (
  SELECT hundredths, sentiment, epoch_us(msg_ts) AS time,
    (max(epoch_us(msg_ts)) OVER () // 2000000 + 1) * 2000000 AS window_end,
    floor(lon::DECIMAL(22, 6) * 100)::BIGINT AS cell_x,
    floor(lat::DECIMAL(22, 6) * 100)::BIGINT AS cell_y
  FROM collected JOIN scores USING (text)
  WHERE reject_reason IS NULL AND lon IS NOT NULL
)
SELECT layer, cell_x, cell_y, make_timestamp(window_end) AS window_end, count(*) AS n,
  avg(hundredths) / 100 AS mean_polarity,
  count(*) FILTER (sentiment = 'very positive') AS n_very_positive,
  count(*) FILTER (sentiment = 'positive') AS n_positive,
  count(*) FILTER (sentiment = 'neutral') AS n_neutral,
  count(*) FILTER (sentiment = 'negative') AS n_negative,
  count(*) FILTER (sentiment = 'very negative') AS n_very_negative
FROM drawn JOIN (VALUES ('all', NULL), ('day', 24), ('hour', 1)) AS layers (layer, hours)
  ON hours IS NULL OR time >= window_end - hours * 3600000000
GROUP BY ALL
