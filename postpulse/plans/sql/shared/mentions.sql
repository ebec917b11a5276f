-- Every mention of another account by a known author.
-- uses: tokens
SELECT post_id, received_at, ts, author AS source, lower(regexp_extract(token, '^@(\w+)', 1)) AS target
FROM tokens
WHERE target <> '' AND source <> target
