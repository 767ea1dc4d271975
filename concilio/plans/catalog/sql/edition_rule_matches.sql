SELECT DISTINCT edition, program_id, series_id, content_class,
       CASE WHEN content_class = 'movie' AND title_type IN ('movie', 'tvMovie', 'tvSpecial') THEN 1
            WHEN content_class = 'movie' AND title_type IN ('short', 'tvShort') THEN 2
            WHEN content_class = 'short-form' AND title_type IN ('short', 'tvShort', 'tvSpecial') THEN 1
            WHEN content_class = 'short-form' AND title_type IN ('movie', 'tvMovie') THEN 2
            WHEN content_class = 'series' AND season_number = 1 AND episode_number = 1
                 AND title_type IN ('tvSeries', 'tvMiniSeries') THEN 1 END AS tier,
       external_id
FROM catalog_editions AS program
JOIN title_cast_index AS work
  ON original_title = program_title AND work.release_year = program.release_year AND lead_name = main_actor
QUALIFY tier = min(tier) OVER (PARTITION BY content_class, program_title, program.release_year, main_actor)
