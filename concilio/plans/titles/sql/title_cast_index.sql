SELECT DISTINCT coalesce(remapped_to, title_id) AS external_id, title_type, original_title, release_year,
       lead_name_id, full_name AS lead_name
FROM titles
JOIN title_json_fields USING (title_id)
JOIN people ON name_id = lead_name_id
WHERE title_type IN ('movie', 'tvMovie', 'tvSpecial', 'short', 'tvShort', 'tvSeries', 'tvMiniSeries')
