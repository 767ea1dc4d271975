SELECT external_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, external_id NULLS LAST) AS frequency_rank
FROM catalog_mapping_refresh
GROUP BY external_id
