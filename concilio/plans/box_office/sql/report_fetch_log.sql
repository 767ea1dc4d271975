SELECT title,
       CASE WHEN http_status = 200 THEN 'Archivo guardado'
            WHEN coalesce(reply, '') = '' THEN 'Error: no reply'
            ELSE 'Error: ' || regexp_split_to_array(reply, '[\r\n]')[1] END AS status,
       DATE '2025-12-30' AS batch_date
FROM (SELECT DISTINCT title FROM report_file_status WHERE status = 'no se descargo')
LEFT JOIN service_calls ON service = 'portal' AND request = title
QUALIFY row_number() OVER (PARTITION BY title ORDER BY called_at DESC, call_id DESC) = 1
