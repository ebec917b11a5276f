-- All posts by their own time.
SELECT ts AS time, text FROM posts
