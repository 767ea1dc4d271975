SELECT edition, 'program' AS link_level, series_id, external_id, min(program_id) AS program_id
FROM (
    SELECT edition, series_id, external_id, program_id FROM edition_rule_matches WHERE content_class != 'series'
    UNION
    SELECT edition, series_id, external_id, program_id FROM edition_agreements WHERE ref_level = 'program'
)
GROUP BY ALL
UNION
SELECT edition, 'series', series_id, min(external_id), NULL
FROM edition_rule_matches WHERE content_class = 'series' GROUP BY edition, program_id, series_id
UNION
SELECT edition, 'series', series_id, external_id, NULL FROM edition_agreements WHERE ref_level != 'program'
