SELECT viewed_at::DATE AS view_date, platform, count(*) AS n_views,
       count(*) - count(external_id) AS n_missing, count(title_id) AS n_known,
       count(external_id) - count(title_id) AS n_unknown
FROM (SELECT DISTINCT * FROM viewing)
LEFT JOIN titles ON title_id = external_id
GROUP BY ALL
