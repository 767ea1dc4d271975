SELECT title, season, release_year, title_type, count(DISTINCT view_id) AS n_views,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM viewing
WHERE external_id IS NULL
GROUP BY ALL
