SELECT file_name, line_no, file_id,
       TRY_CAST(regexp_extract(cells[list_position(names, 'week')], '^ *[+-]?[0-9]+ *$') AS INT) AS week_no,
       cells[list_position(names, 'country')] AS country,
       TRY_CAST(regexp_extract(cells[list_position(names, 'gross')], '^ *[+-]?[0-9.]+ *$') AS DECIMAL(18, 2)) AS gross,
       TRY_CAST(regexp_extract(cells[list_position(names, 'admissions')], '^ *[+-]?[0-9]+ *$') AS BIGINT) AS admissions,
       TRY_CAST(regexp_extract(cells[list_position(names, 'screens')], '^ *[+-]?[0-9]+ *$') AS INT) AS screens
FROM landing_lines
WHERE folder = 'weekly' AND is_record AND list_has_all(names, ['week', 'gross'])
