SELECT coalesce(content_class, 'all') AS content_class, count(*) AS n_rows,
       count(*) FILTER (id_source = 'mapping') AS n_mapped, count(external_id) AS n_with_id,
       count(title) AS n_with_title, count(release_year) AS n_with_year, count(main_actor) AS n_with_actor,
       n_mapped / nullif(n_rows, 0) AS mapped_share, n_with_id / nullif(n_rows, 0) AS id_share
FROM catalog_mapping_refresh AS refreshed
GROUP BY ROLLUP (refreshed.content_class)
