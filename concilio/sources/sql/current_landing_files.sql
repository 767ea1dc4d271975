SELECT *
FROM landing_files
QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY landed_at DESC, file_id DESC) = 1
