-- The portal's replies that become report files, in the form of deliveries.
WITH deciding_calls AS (
    SELECT *
    FROM (SELECT DISTINCT title, file_name FROM report_file_status WHERE status = 'no se descargo')
    JOIN service_calls ON service = 'portal' AND request = title
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT (SELECT max(file_id) FROM landing_files) + row_number() OVER (ORDER BY call_id) AS file_id,
       'weekly' AS folder, file_name, called_at AS landed_at, reply AS file_text
FROM deciding_calls
WHERE http_status = 200
