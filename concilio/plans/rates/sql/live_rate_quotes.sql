SELECT * EXCLUDE (service) FROM rate_entries WHERE service = 'rates_live'
