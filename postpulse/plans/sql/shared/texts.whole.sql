-- The distinct untruncated texts of the decoded messages.
-- uses: decoded
SELECT DISTINCT coalesce(doc ->> '$.extended.full_text', text) AS text FROM decoded
WHERE reject_reason IS NULL
