SELECT title_id,
       TRY_CAST(regexp_extract(json_extract_string(episode, '$.episodeNumber'), '^-?[0-9]+$') AS INT) AS episode_number,
       TRY_CAST(regexp_extract(json_extract_string(episode, '$.seasonNumber'), '^-?[0-9]+$') AS INT) AS season_number,
       json_extract_string(episode, '$.seriesTitleId') AS series_title_id,
       json_extract_string(CASE WHEN json_valid(cast_members) THEN cast_members END, '$[0].nameId') AS lead_name_id,
       json_extract_string(CASE WHEN json_valid(genres) THEN genres END, '$[0]') AS first_genre,
       translate(countries, '[]"', '') AS country_list
FROM (SELECT *, CASE WHEN json_valid(episode_info) THEN episode_info END AS episode FROM titles)
