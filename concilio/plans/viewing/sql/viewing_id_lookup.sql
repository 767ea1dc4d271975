WITH hits AS (
    SELECT query_text, provider, result_rank, regexp_extract(url, 'tt[0-9]{7,8}') AS external_id
    FROM search_results
    WHERE attempt = 1 AND external_id != ''
      AND result_rank BETWEEN 1 AND CASE provider WHEN 'a' THEN 10 WHEN 'b' THEN 3 END
)
SELECT title, release_year, title_type, external_id, provider,
       CASE WHEN provider IS NOT NULL THEN tried.variant_no END AS variant_no, result_rank
FROM search_variants AS tried
LEFT JOIN hits ON hits.query_text = tried.query_text AND (provider = 'a' OR tried.variant_no <= 2)
QUALIFY row_number() OVER (
    PARTITION BY title, release_year, title_type ORDER BY provider NULLS LAST, tried.variant_no, result_rank, external_id
) = 1
