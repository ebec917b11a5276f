-- uses: valid_pushes
SELECT kind, generate_subscripts(label_list, 1) AS rank, unnest(label_list) AS token,
  unnest(count_list) AS n, push_id, received_at
FROM (
  FROM valid_pushes
  QUALIFY row_number() OVER (PARTITION BY kind ORDER BY received_at DESC, push_id DESC) = 1
)
