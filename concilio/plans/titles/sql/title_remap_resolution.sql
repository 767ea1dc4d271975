-- Walks backwards from the ends of the chains; whatever is never reached runs in circles.
WITH RECURSIVE reached AS (
    SELECT title_id, CASE WHEN remapped_to IS NULL THEN 'current' ELSE 'dangling' END AS status,
           coalesce(remapped_to, title_id) AS final_id, (remapped_to IS NOT NULL)::INT AS hops
    FROM titles
    WHERE remapped_to IS NULL OR remapped_to NOT IN (SELECT title_id FROM titles)
    UNION ALL
    SELECT titles.title_id, replace(status, 'current', 'remapped'), final_id, hops + 1
    FROM titles
    JOIN reached ON remapped_to = reached.title_id
)
SELECT title_id, coalesce(status, 'cycle') AS status, final_id, hops
FROM titles
LEFT JOIN reached USING (title_id)
