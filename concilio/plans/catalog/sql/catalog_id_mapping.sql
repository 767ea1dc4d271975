SELECT * EXCLUDE (edition) FROM edition_mappings WHERE edition = 'fresh'
