SELECT * EXCLUDE (edition) FROM edition_links WHERE edition = 'fresh'
