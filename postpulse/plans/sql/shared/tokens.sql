-- Every occurrence of a hashtag or mention in the posts.
-- uses: words
SELECT * EXCLUDE (word), if(word LIKE '#%', 'hashtag', 'mention') AS kind, word AS token
FROM words
WHERE word LIKE '#_%' OR word LIKE '@_%'
