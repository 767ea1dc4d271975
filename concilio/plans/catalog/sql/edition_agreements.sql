WITH asked AS (
    SELECT edition, program_id, series_id, unnest(['program', 'series', 'season']) AS ref_level,
           unnest([program_id, series_id, series_id]) AS content, unnest([program_ref, series_ref, season_ref]) AS ref
    FROM edition_open_programs
)
SELECT DISTINCT edition, ref_level, program_id, series_id, a.external_id
FROM asked
JOIN id_claims AS a ON a.source_name = 'a' AND a.content_id = content
JOIN id_claims AS c ON c.source_name = 'c' AND c.external_id = a.external_id AND c.product_id = ref
JOIN id_claims AS b ON b.source_name = 'b' AND b.external_id = a.external_id
WHERE b.product_id = ref OR (ref_level != 'program' AND ref IN (b.group_number, b.product_number))
