SELECT view_id, external_id, title, title_id, original_title, titles.release_year AS registry_year, episode_number,
       season_number, series_title_id, country_list, external_id IS NULL AS id_missing
FROM viewing
LEFT JOIN titles ON title_id = external_id
LEFT JOIN title_json_fields USING (title_id)
