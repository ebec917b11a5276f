-- uses: timed.collected, last_ranking, texts.messages, scores, styles
SELECT if(kind = 'hashtag', 'trending', 'influencers') AS panel, token AS label, rank, n
FROM last_ranking WHERE rank <= 10
UNION ALL BY NAME
SELECT 'map' AS panel, sentiment AS label, count(*) AS n, color
FROM collected JOIN scores USING (text) JOIN styles USING (sentiment)
WHERE reject_reason IS NULL AND lon IS NOT NULL
GROUP BY ALL
