SELECT folder, file_name, deliveries, file_id, landed_at, coalesce(strlen(file_text), 0) AS size_bytes
FROM current_landing_files
JOIN (SELECT folder, file_name, count(*) AS deliveries FROM landing_files GROUP BY ALL) USING (folder, file_name)
