SELECT ref_level, series_id, external_id, count(DISTINCT program_id) AS n_programs
FROM edition_agreements
WHERE edition = 'fresh' AND ref_level != 'program'
GROUP BY ALL
