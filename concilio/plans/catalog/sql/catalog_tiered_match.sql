SELECT * EXCLUDE (edition) FROM edition_rule_matches WHERE edition = 'fresh' AND content_class != 'series'
