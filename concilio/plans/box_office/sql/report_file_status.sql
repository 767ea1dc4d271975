WITH tidied AS (
    SELECT listing_file, line_no, regexp_replace(title, '[\r\n]', '', 'g') AS one_line,
           trim(regexp_replace(one_line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '"') AS tidy,
           list_transform(string_split(tidy, ','), lambda part:
               regexp_replace(part, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS parts
    FROM listing_rows
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_rows) AND title IS NOT NULL
), named AS (
    SELECT listing_file, line_no,
           CASE WHEN len(parts) = 2 AND lower(parts[2]) IN ('o', 'a', 'os', 'as', 'um', 'uma', 'uns', 'umas', 'à')
                THEN parts[2] || ', ' || parts[1] ELSE tidy END AS title,
           translate(title, ':, ', '___') || '_2025.csv' AS file_name
    FROM tidied
)
SELECT *, CASE WHEN file_name IN (SELECT file_name FROM landing_files WHERE folder = 'weekly')
               THEN 'descargado' ELSE 'no se descargo' END AS status
FROM named
