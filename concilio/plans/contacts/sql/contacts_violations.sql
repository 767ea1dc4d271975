WITH records AS (
    SELECT file_id, line_no, is_record,
           CASE WHEN is_record THEN cells[list_position(names, 'name')] END AS name,
           CASE WHEN is_record THEN cells[list_position(names, 'email')] END AS email
    FROM landing_lines
    WHERE folder = 'contacts'
), judged AS (
    SELECT *, count(*) FILTER (length(name) <= 100 AND length(email) <= 255) OVER (
               PARTITION BY email ORDER BY file_id, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier_uses
    FROM records
), listed AS (
    SELECT file_id, line_no,
           unnest([CASE WHEN NOT is_record THEN 'malformed' WHEN name IS NULL THEN 'name_null' END,
                   CASE WHEN length(name) > 100 THEN 'name_too_long' END,
                   CASE WHEN length(email) > 255 THEN 'email_too_long' END,
                   CASE WHEN earlier_uses > 0 THEN 'email_duplicate' END]) AS violation,
           name, email
    FROM judged
)
SELECT * FROM listed WHERE violation IS NOT NULL
