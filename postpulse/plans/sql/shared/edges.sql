-- Who mentions whom.
-- uses: mentions
SELECT source, target, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM mentions GROUP BY ALL
