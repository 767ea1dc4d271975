SELECT file_name AS listing_file, line_no,
       try_strptime(regexp_extract(file_name, '^listing_([0-9]{8})_[0-9]+\.csv$', 1), '%Y%m%d')::DATE AS snapshot_date,
       try_strptime(regexp_extract(cells[list_position(names, 'release_date')], '^[0-9]+/[0-9]+/[0-9]{4}$'),
                    '%m/%d/%Y')::DATE AS release_date,
       cells[list_position(names, 'title')] AS title,
       TRY_CAST(regexp_extract(cells[list_position(names, 'admissions')], '^ *[+-]?[0-9]+ *$') AS BIGINT) AS admissions,
       TRY_CAST(regexp_extract(cells[list_position(names, 'weeks')], '^ *[+-]?[0-9]+ *$') AS INT) AS weeks,
       TRY_CAST(regexp_extract(cells[list_position(names, 'gross')], '^ *[+-]?[0-9.]+ *$') AS DECIMAL(18, 2)) AS gross
FROM landing_lines
WHERE folder = 'listings' AND is_record AND snapshot_date IS NOT NULL
