-- The five classes and their ranges of polarity in hundredths.
SELECT * FROM (VALUES
  ('very positive', 61, 100), ('positive', 11, 60), ('neutral', -10, 10),
  ('negative', -60, -11), ('very negative', -100, -61)
) AS ranges (sentiment, lowest, highest)
