SELECT program_id, series_id, min(external_id) AS external_id
FROM edition_rule_matches
WHERE edition = 'fresh' AND content_class = 'series'
GROUP BY ALL
