-- The distinct texts of the posts, cut and whole.
SELECT text FROM posts WHERE text IS NOT NULL
UNION
SELECT full_text FROM posts WHERE full_text IS NOT NULL
