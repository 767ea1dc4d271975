SELECT DISTINCT external_id, season, aired_date, regional_release_date, first_genre
FROM availability
LEFT JOIN title_json_fields ON title_id = external_id
WHERE platform IN ('Velunix', 'Zorva', 'Zorva Plus', 'Kelmora  Video')
  AND data_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
  AND content_type = 'Tv Show'
