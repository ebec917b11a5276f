-- uses: bayes_model
SELECT *, (SELECT (count(*) FILTER (positive) + 1) / (count(*) + 2) FROM training) AS prior_pos
FROM bayes_model
