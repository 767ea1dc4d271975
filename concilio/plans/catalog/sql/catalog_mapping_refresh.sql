WITH found AS (
    SELECT query_text, id_segment, provider || attempt AS stage
    FROM search_results
    JOIN search_url_ids USING (url)
    WHERE id_segment IS NOT NULL AND attempt IN (1, 2)
      AND result_rank BETWEEN 1 AND CASE provider WHEN 'a' THEN 1 WHEN 'b' THEN 2 END
    QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY attempt, provider, result_rank, id_segment) = 1
)
SELECT merged.* REPLACE (coalesce(external_id, id_segment) AS external_id),
       CASE WHEN merged.external_id IS NULL THEN stage ELSE 'mapping' END AS id_source
FROM catalog_mapping_append AS merged
LEFT JOIN found ON query_text = concat_ws(', ', content_class, title, release_year, main_actor, 'TITLES')
