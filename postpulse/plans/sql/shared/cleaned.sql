-- Each text with its clean form, its plain words and its tokens.
SELECT text,
  regexp_replace(text, '[^\x00-\x7f]', '', 'g') AS clean,
  regexp_extract_all(lower(clean), '[a-z'']+') AS plain_words,
  [word FOR word IN string_split(clean, ' ') IF word LIKE '#_%' OR word LIKE '@_%'] AS token_list
FROM texts
