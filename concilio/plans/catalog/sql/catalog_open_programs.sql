SELECT * EXCLUDE (edition) FROM edition_open_programs WHERE edition = 'fresh'
