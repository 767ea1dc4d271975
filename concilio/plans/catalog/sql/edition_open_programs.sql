SELECT *
FROM catalog_editions
ANTI JOIN (SELECT * FROM edition_rule_matches WHERE content_class != 'series') USING (edition, program_id)
