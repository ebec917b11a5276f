-- uses: timed.arrival, last_ranking, texts.messages, scores
SELECT if(kind = 'hashtag', 'trending', 'influencers') AS output, token AS label, rank, n
FROM last_ranking WHERE rank <= 10
UNION ALL BY NAME
SELECT 'sentiment' AS output, sentiment AS label, count(*) AS n
FROM decoded JOIN scores USING (text)
WHERE topic = 'posts_geo' AND reject_reason IS NULL AND lon IS NOT NULL
GROUP BY ALL
