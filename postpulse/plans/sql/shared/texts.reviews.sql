-- The distinct texts of the reviews.
SELECT DISTINCT text FROM film_reviews WHERE text IS NOT NULL
