WITH totals AS (
    SELECT (SELECT max(snapshot_date) FROM listing_rows) - snapshot_date AS days_ago, title,
           sum(admissions)::BIGINT AS admissions, max(weeks) AS weeks, sum(gross)::DECIMAL(28, 2) AS gross
    FROM listing_rows
    WHERE title IS NOT NULL
    GROUP BY snapshot_date, title
)
SELECT title,
       CASE WHEN prev.days_ago IS NULL THEN 'added'
            WHEN today.days_ago IS NULL THEN 'removed'
            WHEN today.admissions IS DISTINCT FROM prev.admissions OR today.weeks IS DISTINCT FROM prev.weeks
                 OR today.gross IS DISTINCT FROM prev.gross THEN 'changed'
            ELSE 'unchanged' END AS change,
       today.admissions, today.weeks, today.gross,
       prev.admissions AS prev_admissions, prev.weeks AS prev_weeks, prev.gross AS prev_gross
FROM (SELECT * FROM totals WHERE days_ago = 0) AS today
FULL JOIN (SELECT * FROM totals WHERE days_ago = 1) AS prev USING (title)
