-- The pushes that update a board.
SELECT *, if(endpoint = 'update_trending', 'hashtag', 'mention') AS kind
FROM board_pushes
WHERE endpoint IN ('update_trending', 'update_influencers') AND len(label_list) = len(count_list)
