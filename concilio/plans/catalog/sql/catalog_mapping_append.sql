WITH published AS (SELECT * EXCLUDE (edition) FROM edition_mappings WHERE edition = 'published')
SELECT *, false AS is_new FROM published
UNION ALL
SELECT *, true
FROM catalog_id_mapping
WHERE program_id IN (SELECT program_id FROM catalog_id_mapping EXCEPT SELECT program_id FROM published)
   OR series_id IN (SELECT series_id FROM catalog_id_mapping EXCEPT SELECT series_id FROM published)
