-- The distinct texts of the decoded messages.
-- uses: decoded
SELECT DISTINCT text FROM decoded WHERE text IS NOT NULL
