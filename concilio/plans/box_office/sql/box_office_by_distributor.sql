WITH title_keys AS (
    SELECT title, replace(replace(replace(lower(title), 'the ', ''), 'a ', ''), 'an ', '') AS bare,
           regexp_replace(bare, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS title_key
    FROM (SELECT title FROM title_lists UNION SELECT title FROM box_office_ingest)
), distributors AS (
    SELECT title_key, first(distributor ORDER BY row_id) AS distributor
    FROM title_lists
    JOIN title_keys USING (title)
    WHERE list_name = 'box_office'
    GROUP BY title_key
), totals AS (
    SELECT distributor, country, count(DISTINCT title) AS n_titles,
           coalesce(sum(gross), 0)::DECIMAL(28, 2) AS gross, coalesce(sum(admissions), 0)::BIGINT AS admissions
    FROM box_office_ingest
    JOIN title_keys USING (title)
    LEFT JOIN distributors USING (title_key)
    GROUP BY ALL
)
SELECT *, gross::DOUBLE / nullif(sum(gross) OVER (PARTITION BY country), 0)::DOUBLE AS gross_share
FROM totals
