-- uses: tokens
SELECT date_trunc('hour', ts) AS hour_start, kind, token, count(*) AS n FROM tokens GROUP BY ALL
