SELECT program_id, series_id, external_id FROM edition_agreements WHERE edition = 'fresh' AND ref_level = 'program'
