-- The catalog as it is now, and as it was when the mapping was first published.
SELECT 'fresh' AS edition, * FROM programs
UNION ALL
SELECT 'published', * FROM programs WHERE added_at < TIMESTAMP '2025-10-01'
