WITH totals AS (
    SELECT snapshot_date, title,
           sum(admissions)::BIGINT AS admissions, max(weeks) AS weeks, sum(gross)::DECIMAL(28, 2) AS gross
    FROM listing_rows
    WHERE title IS NOT NULL
    GROUP BY snapshot_date, title
), stretches AS (
    SELECT *,
           snapshot_date - row_number() OVER (PARTITION BY title, admissions, weeks, gross ORDER BY snapshot_date)::INT
               AS stretch,
           CASE WHEN lag(snapshot_date) OVER (PARTITION BY title ORDER BY snapshot_date) = snapshot_date - 1
                THEN 'changed' ELSE 'added' END AS opening
    FROM totals
)
SELECT title, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       arg_min(opening, snapshot_date) AS change,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM listing_rows) AS is_current,
       admissions, weeks, gross
FROM stretches
GROUP BY title, admissions, weeks, gross, stretch
