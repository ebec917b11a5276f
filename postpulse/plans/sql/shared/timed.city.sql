-- The city's English posts by their own time.
-- uses: located
SELECT ts AS time, text FROM located WHERE in_city
