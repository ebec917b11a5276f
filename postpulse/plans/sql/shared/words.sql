-- Every space-separated word of every ASCII-cleaned text.
SELECT post_id, ts, received_at, screen_name,
  translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS author,
  generate_subscripts(pieces, 1) - 1 AS pos,
  unnest(pieces) AS word
FROM (SELECT *, string_split(regexp_replace(text, '[^\x00-\x7f]', '', 'g'), ' ') AS pieces FROM posts)
