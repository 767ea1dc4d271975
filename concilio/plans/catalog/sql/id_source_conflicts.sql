WITH given AS (
    SELECT program_id, source_name, external_id
    FROM programs JOIN id_claims ON source_name = 'a' AND content_id = program_id
    UNION
    SELECT program_id, source_name, external_id
    FROM programs JOIN id_claims ON source_name IN ('b', 'c') AND product_id = program_ref
), per_id AS (
    SELECT program_id, list(source_name) AS sources FROM given WHERE external_id IS NOT NULL GROUP BY program_id, external_id
)
SELECT program_id, count(*) FILTER ('a' IN sources) AS n_a, count(*) FILTER ('b' IN sources) AS n_b,
       count(*) FILTER ('c' IN sources) AS n_c, count(*) FILTER (len(sources) = 3) AS n_agreed,
       CASE WHEN n_agreed = 1 THEN 'agreed' WHEN n_agreed > 1 THEN 'ambiguous' WHEN n_a + n_b + n_c = 0 THEN 'silent'
            WHEN n_a * n_b * n_c > 0 THEN 'conflict' ELSE 'incomplete' END AS verdict
FROM (SELECT DISTINCT program_id FROM programs WHERE program_id IS NOT NULL)
LEFT JOIN per_id USING (program_id)
GROUP BY program_id
