-- The outline and fill colour of each class.
SELECT * FROM (VALUES
  ('very positive', '#50cc1b', '#8bde68'),
  ('positive', '#68dea3', '#c7fce2'),
  ('neutral', '#ede742', '#fcfab3'),
  ('negative', '#3810eb', '#8b73f5'),
  ('very negative', '#f01111', '#f54040')
) AS colours (sentiment, color, fill_color)
