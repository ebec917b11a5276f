-- uses: edges
SELECT edges.*, coalesce(back.n, 0) AS n_back
FROM edges LEFT JOIN edges AS back ON back.source = edges.target AND back.target = edges.source
