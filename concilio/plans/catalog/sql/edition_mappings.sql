WITH records AS (
    SELECT file_id, line_no, cells[list_position(names, 'series_id')] AS series_id,
           cells[list_position(names, 'action')] AS action, cells[list_position(names, 'value')] AS value
    FROM landing_lines
    WHERE folder = 'overrides' AND is_record
), fixes AS (
    SELECT series_id, bool_or(action = 'clear_id') AS cleared, bool_or(action = 'set_title') AS retitled,
           last(value ORDER BY file_id, line_no) FILTER (action = 'set_title') AS new_title
    FROM records
    GROUP BY series_id
)
SELECT edition, program_id, film.series_id, content_class, is_animated, program_title AS title, release_year,
       original_language, country, main_actor, external_id
FROM catalog_editions AS film
LEFT JOIN edition_links USING (edition, program_id)
WHERE content_class IN ('movie', 'short-form')
UNION
SELECT edition, NULL, series_id, content_class, is_animated, CASE WHEN retitled THEN new_title ELSE series_title END,
       release_year, original_language, country, main_actor, CASE WHEN cleared THEN NULL ELSE external_id END
FROM catalog_editions
LEFT JOIN edition_links USING (edition, series_id)
LEFT JOIN fixes USING (series_id)
WHERE content_class = 'series' AND season_number = 1 AND episode_number = 1
